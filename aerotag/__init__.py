"""aerotag: customer profile tags for an airport-services membership business, on Spark.

The package derives profile tags from card, issuer and order tables (membership
tiers, recent product usage, average spend, a daily usage counter), folds them
into keyed profile stores as versioned snapshots, and counts words in text files
and streams. Every job is a DataFrame plan; Catalyst and Tungsten pick the
physical strategy.

Layout:

- ``aerotag.sources``: declared table schemas, table readers, id-range reads,
  snapshot stores and text sinks.
- ``aerotag.functions``: column expressions (tier rules, usage labels, tokens,
  dates, document keys).
- ``aerotag.operators``: the tag jobs as DataFrame-to-DataFrame functions.
- ``aerotag.plans``: end-to-end jobs over a folder of tables, profile store
  builds and the scheduled daily run.
- ``aerotag.streaming``: the streaming word counts.
"""

__version__ = "0.7.0"
