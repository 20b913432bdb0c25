"""Parallel id-range reads of keyed tables.

A database table is read by many tasks at once by giving each task one id range.
The ranges only split the read: the first range also takes ids below the lower
bound and NULL ids, the last takes ids at or above the upper bound, so rows
outside the configured bounds are never lost. A table can also be read as id
bands (for example below and above one id), each band split into ranges of its
own stride.

File sources (Parquet) are already split in parallel by file and row group, so
for them a band is a pushed-down filter over one scan and no per-range scans are
made.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotag.sources.tables import conform

# Slots of ids counted for each range that follows their spread.
SLOTS = 20


@dataclass(frozen=True)
class IdBand:
    """Ids strictly above ``above`` and strictly below ``below`` (None: unbounded)."""

    column: str
    above: int | None = None
    below: int | None = None

    def sql(self) -> str:
        parts = []
        if self.above is not None:
            parts.append(f"{self.column} > {self.above}")
        if self.below is not None:
            parts.append(f"{self.column} < {self.below}")
        return " AND ".join(parts) if parts else "TRUE"

    def column_predicate(self) -> Column:
        cond = F.lit(True)
        if self.above is not None:
            cond = cond & (F.col(self.column) > F.lit(self.above))
        if self.below is not None:
            cond = cond & (F.col(self.column) < F.lit(self.below))
        return cond

    @property
    def bounded(self) -> bool:
        return self.above is not None or self.below is not None


def even_edges(counts: Sequence[tuple[int, int]], num_partitions: int) -> list[int]:
    """Where to split ids so that ranges hold about as many rows each.

    ``counts`` are the first id and the number of rows of slots of ids. Ranges consist of whole slots.
    """
    counts = sorted(counts)
    share, rows, edges = sum(n for _, n in counts) / num_partitions, 0, []
    for first, n in counts:
        if rows >= share * (len(edges) + 1):
            edges.append(first)
        rows += n
    return edges


def range_predicates(
    column: str, lower: int, upper: int, num_partitions: int, band: IdBand | None = None, edges: Sequence[int] | None = None
) -> list[str]:
    """SQL predicates, one per task, splitting ids between ``lower`` and ``upper``, or at ``edges`` if given.

    Without a band the predicates cover every row exactly once (NULL ids go to the
    first range). With a band every predicate is ANDed with the band, so together
    they cover exactly the band's rows.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if edges is None:
        n = max(1, min(num_partitions, upper - lower))
        edges = sorted({lower + int(round((upper - lower) / n * i)) for i in range(1, n)})
    preds = []
    if not edges:
        preds.append(f"({column} IS NULL OR {column} IS NOT NULL)")
    else:
        preds.append(f"({column} < {edges[0]} OR {column} IS NULL)")
        for lo, hi in zip(edges, edges[1:]):
            preds.append(f"({column} >= {lo} AND {column} < {hi})")
        preds.append(f"({column} >= {edges[-1]})")
    if band is not None and band.bounded:
        preds = [f"{p} AND ({band.sql()})" for p in preds]
    return preds


@dataclass(frozen=True)
class ParquetSource:
    """A table stored as Parquet files."""

    path: str

    def read(self, spark: SparkSession, declared: T.StructType, name: str, band: IdBand | None = None, **_ignored) -> DataFrame:
        """The table conformed to ``declared``, limited to ``band``; range arguments are not needed."""
        df = conform(spark.read.parquet(self.path), declared, name)
        if band is not None and band.bounded:
            df = df.where(band.column_predicate())
        return df


@dataclass(frozen=True)
class JdbcSource:
    """A database table read over JDBC, split into parallel id ranges."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        declared: T.StructType,
        name: str,
        band: IdBand | None = None,
        column: str | None = None,
        lower: int = 0,
        upper: int = 0,
        num_partitions: int = 1,
        spread: bool = False,
    ) -> DataFrame:
        """The table conformed to ``declared``, read in id ranges of ``column`` when given.

        With ``spread`` the ranges follow how the ids are spread, not ``lower`` and ``upper``.
        """
        if column is None:
            preds = [band.sql()] if band is not None and band.bounded else None
        else:
            edges = even_edges(self.id_counts(spark, column, SLOTS * num_partitions), num_partitions) if spread else None
            preds = range_predicates(column, lower, upper, num_partitions, band, edges)
        # Database timestamps are wall-clock times, read as TIMESTAMP_NTZ like the declared schemas.
        props = {"preferTimestampNTZ": "true", **self.properties}
        if preds is None:
            df = spark.read.jdbc(self.url, self.table, properties=props)
        else:
            df = spark.read.jdbc(self.url, self.table, predicates=preds, properties=props)
        return conform(df, declared, name)

    def id_counts(self, spark: SparkSession, column: str, slots: int) -> list[tuple[int, int]]:
        """First id and number of rows of ``slots`` equal slots of ids, counted by the database."""
        query = lambda q: spark.read.jdbc(self.url, f"({q}) q", properties=self.properties)
        ends = query(f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self.table}").first()
        if ends["low"] is None:
            return []
        width = (int(ends["high"]) - int(ends["low"])) // slots + 1
        slot = f"FLOOR(({column} - {ends['low']}) / {width})"
        counts = query(f"SELECT {slot} AS slot, COUNT(*) AS n FROM {self.table} WHERE {column} IS NOT NULL GROUP BY {slot}")
        return [(int(ends["low"]) + int(r["slot"]) * width, int(r["n"])) for r in counts.collect()]


TableSource = ParquetSource | JdbcSource
