"""Mixes documents of several sources to target shares of words.

A source that is to give more than it has is taken whole, once or several times;
what is left of its target is a weighted random selection without replacement.
For that, every document draws an exponential key, divided by its quality, and
the documents of a source are taken by rising key until their words fill the
target. The keys come from a hash of the document id, so reruns agree.

No source is sorted in one piece. Its documents are dealt by key to about as many
slices as a slice has documents; sums of slices and sums inside a slice
together give the words before each document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotag.llm.tables import saved
from aerotag.session import bounded_broadcast

# Qualities are held between these, so that no slice of keys fills up.
LEAST_QUALITY, MOST_QUALITY = 0.25, 4.0


def word_count(text: Column) -> Column:
    """The number of words of a text: runs of anything but ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def in_turn(sources: DataFrame, weights: Sequence[float], column: str = "source") -> DataFrame:
    """``sources`` with a weight each: ``weights`` in turn, by rising ``column``, null last."""
    ordered = sources.orderBy(F.col(column).asc_nulls_last()).withColumn("place", F.monotonically_increasing_id())
    ordered = saved(ordered.withColumn("part", F.shiftright("place", 33)), "ordered-sources")
    parts = ordered.groupBy("part").agg(F.count("*").alias("rows"))  # one row for each partition of the sort
    before = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    number = (F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (number + 1).cast("int"))
    return ordered.join(F.broadcast(before), "part").withColumn("weight", weight).drop("part", "place", "before")


def with_targets(sources: DataFrame, most_times: int = 3) -> DataFrame:
    """``sources`` (source_size, weight) with the words that each is to give, as target.

    All sizes together are shared by weight. No target exceeds ``most_times`` the size of
    its source; the excess goes to the others by weight, again and again until none does.
    """
    most = most_times * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        over = F.lit(share) * F.col("weight") >= most
        now, words, weight = sources.agg(
            F.count_if(over), F.coalesce(F.sum(F.when(over, most)), F.lit(0)), F.sum(F.when(~over, F.col("weight")))
        ).first()
        if now == full or not weight:
            return sources.withColumn("target", F.least(F.lit(share) * F.col("weight"), most.cast("double")))
        share, full = (total - words) / weight, now


def drawn_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """A random key, from an exponential distribution whose rate is the quality: good documents draw low ones."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform) / quality


def mixed(docs: DataFrame, weights: Sequence[float], most_times: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document a mix takes, from ``docs`` (doc_id, source, size, quality).

    Sources weigh ``weights`` in turn, by name, null last. Returned are doc_id, size,
    source_size, the source's target and taken: the document's size as often as the mix has
    it. Documents stay whole, so a source misses its target by a few words; one of its
    documents is exchanged to come as near as possible.

    A null quality counts as 1, a null size as 0. Documents without words are never
    taken. Repeated rows are documents of their own. An empty table gives no rows, and
    other columns are not carried along.
    """
    quality = F.least(F.greatest(F.coalesce("quality", F.lit(1.0)), F.lit(LEAST_QUALITY)), F.lit(MOST_QUALITY))
    size = F.coalesce("size", F.lit(0)).cast("long")
    docs = docs.select("doc_id", "source", size.alias("size"), quality.alias("quality"))
    docs = saved(docs.withColumn("key", drawn_key(F.col("doc_id"), F.col("quality"), seed)), "sized-documents")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"), F.min("quality").alias("worst"))
    sources = saved(in_turn(sizes, weights), "sources")
    rows, worst = sources.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.min("worst"), F.lit(1.0))).first()
    slices = max(1, math.isqrt(rows))
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = with_targets(sources, most_times).select(F.col("source").alias("name"), "source_size", "target", times.alias("times"))
    targets = saved(targets.withColumn("rest", F.col("target") - F.col("times") * F.col("source_size")), "targets")

    # Rising keys fill rising slices; those of the worst quality fill all slices alike.
    slice_ = F.floor((1 - F.exp(-F.lit(worst) * F.col("key"))) * slices)
    sliced = docs.withColumn("slice", slice_)
    words = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    rising = Window.partitionBy("source").orderBy("slice")
    before = words.select(F.col("source").alias("name"), F.col("slice").alias("slice_"), (F.sum("words").over(rising) - F.col("words")).alias("before"))
    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sliced.withColumn("inside", F.sum("size").over(inside)).withColumn("row", F.count("*").over(inside))
    placed = placed.join(before, F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("slice_"))).drop("name", "slice_")
    placed = placed.join(bounded_broadcast(targets), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = saved(placed.withColumn("upto", F.col("before") + F.col("inside")), "placed-documents")

    # What one document more or less can mend: either another one comes in, or the first
    # that is too long for the target does and one goes for it. The best such change counts.
    in_time = F.col("upto") <= F.col("rest")
    first_over = ~in_time & (F.col("upto") - F.col("size") <= F.col("rest"))
    ends = placed.groupBy("source", "rest").agg(
        F.coalesce(F.max(F.when(in_time, F.col("upto"))), F.lit(0)).alias("reached"), F.min(F.when(~in_time, F.col("upto"))).alias("passed")
    )
    ends = ends.select(F.col("source").alias("name"), (F.col("rest") - F.col("reached")).alias("missing"), (F.col("passed") - F.col("rest")).alias("over"))
    off = F.abs(F.col("size") - F.when(in_time, F.col("over")).otherwise(F.col("missing")))
    changes = placed.join(bounded_broadcast(ends, proof=targets), F.col("source").eqNullSafe(F.col("name"))).where(off < F.col("missing"))
    best = changes.groupBy("name").agg(F.min(F.struct(off.alias("off"), "slice", "row", in_time.alias("goes"))).alias("best"))
    chosen = placed.join(bounded_broadcast(best, proof=targets), F.col("source").eqNullSafe(F.col("name")), "left")
    changed = (F.col("slice") == F.col("best.slice")) & (F.col("row") == F.col("best.row")) | F.col("best.goes") & first_over
    part = in_time != F.coalesce(changed, F.lit(False))
    taken = F.col("size") * (F.col("times") + part.cast("long"))
    return chosen.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
