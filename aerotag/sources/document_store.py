"""Writing profile rows to an Elasticsearch document store.

The stores are normally kept as Parquet snapshots (``aerotag.sources.snapshots``),
which make reruns exact. Where profiles must also be served from a search
index, these helpers write through the elasticsearch-hadoop Spark connector:

- plain upsert by ``id``: a new id is inserted; for an existing id, non-null
  fields overwrite, null fields are left alone, arrays are replaced whole;
- counter upsert: a new id is inserted as is; for an existing id a script adds
  the row's value to one numeric field (a missing field counts as 0).

The connector jar must be on the cluster's classpath; nothing here can be run
without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CONNECTOR_FORMAT = "org.elasticsearch.spark.sql"


def upsert_options(nodes: str, port: int = 9200, id_field: str = "id", create_index: bool = True) -> dict[str, str]:
    """Connector options for an upsert keyed by ``id_field`` that leaves null fields out."""
    return {
        "es.nodes": nodes,
        "es.port": str(port),
        "es.mapping.id": id_field,
        "es.write.operation": "upsert",
        "es.spark.dataframe.write.null": "false",
        "es.index.auto.create": "true" if create_index else "false",
    }


def counter_options(nodes: str, field: str, port: int = 9200, id_field: str = "id") -> dict[str, str]:
    """Connector options that add the row's ``field`` to the stored one (null counts as 0).

    A new id is inserted with the row as is.
    """
    script = (
        f"if (ctx._source.{field} == null) {{ ctx._source.{field} = params.{field} }} "
        f"else {{ ctx._source.{field} += params.{field} }}"
    )
    options = upsert_options(nodes, port, id_field)
    options.update(
        {
            "es.update.script.inline": script,
            "es.update.script.lang": "painless",
            "es.update.script.params": f"{field}:{field}",
        }
    )
    return options


def write_documents(rows: DataFrame, resource: str, options: dict[str, str]) -> None:
    """Write ``rows`` to index ``resource`` with the connector, in parallel from every task."""
    rows.write.format(CONNECTOR_FORMAT).options(**options).mode("append").save(resource)
