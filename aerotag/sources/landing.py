"""Landing all source tables in one run.

Each table is copied whole to a folder of its own. A manifest, written last, names the
folders: readers follow the newest manifest, so all tables change for them at once and a
run that fails half-way is never seen. A table whose files have not changed since the
last manifest keeps its copy.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotag.sources import schemas
from aerotag.sources.ranges import ParquetSource, TableSource
from aerotag.sources.snapshots import Attempts, land_snapshot
from aerotag.sources.tables import SourceTables, conform, file_versions


@dataclass(frozen=True)
class Landing:
    """The id column of a table and, for a database, in how many id ranges it is read."""

    id_column: str
    ranges: int = 1


LANDINGS = {
    "tb_bindrecord": Landing("id", 200),
    "tbldragoncard": Landing("dragoncardid", 400),
    "tblagentinfo": Landing("agentid"),
    "tb_order": Landing("id", 400),
    "tb_order_cip": Landing("id", 200),
}
MANIFEST = "table_name string, path string, version string, row_count long, id_count long, min_id long, max_id long"


def _figures(landed: DataFrame, id_column: str) -> tuple:
    """Rows, distinct ids, least and greatest id."""
    per_id = landed.groupBy(F.col(id_column).alias("id")).count()
    rows = per_id.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("id"), F.min("id"), F.max("id")).first()
    return tuple(rows)


def land_source_tables(spark: SparkSession, sources: Mapping[str, TableSource], root: str, tables_at_once: int = 3) -> DataFrame:
    """Copy ``sources`` (by table name) below ``root`` and return the new manifest.

    Every row is kept as it is, repeated ones too, and the columns are checked against
    the declared schemas. The figures describe the copies.
    """
    manifests = Attempts(spark, f"{root}/manifest")
    last = manifests.latest()
    before = {row["table_name"]: row for row in spark.read.schema(MANIFEST).parquet(last).collect()} if last else {}

    def land(name: str) -> tuple:
        source, how, known = sources[name], LANDINGS[name], before.get(name)
        version = None
        if isinstance(source, ParquetSource):
            version = sha256(repr((source.path, file_versions(spark, source.path))).encode()).hexdigest()
            if known and known["version"] == version:
                return tuple(known)
        path = Attempts(spark, f"{root}/{name}").new()
        land_snapshot(spark, source, schemas.TABLES[name], name, path, how.id_column if how.ranges > 1 else None, num_partitions=how.ranges, spread=True)
        return (name, path, version, *_figures(spark.read.schema(schemas.TABLES[name]).parquet(path), how.id_column))

    with ThreadPoolExecutor(max_workers=tables_at_once) as pool:
        rows = list(pool.map(land, sources))
    return spark.read.schema(MANIFEST).parquet(manifests.write_parquet(spark.createDataFrame(rows, MANIFEST).coalesce(1)))


class LandedTables(SourceTables):
    """The tables of the newest manifest under ``root``, as it was when this was made."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        manifest = Attempts(spark, f"{root}/manifest").latest()
        if manifest is None:
            raise FileNotFoundError(f"no tables have been landed under {root}")
        self.paths = {row["table_name"]: row["path"] for row in spark.read.schema(MANIFEST).parquet(manifest).collect()}

    def read(self, name: str) -> DataFrame:
        return conform(self.spark.read.parquet(self.paths[name]), schemas.TABLES[name], name)


def _figures_sql(name: str, how: Landing) -> str:
    c = how.id_column
    return f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {c}) AS id_count, min({c}) AS min_id, max({c}) AS max_id FROM {name}"


# The figures of all tables as DuckDB SQL.
LANDED_FIGURES_SQL = "\nUNION ALL ".join(_figures_sql(name, how) for name, how in LANDINGS.items())
