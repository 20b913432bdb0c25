"""Versioned snapshots of keyed stores, and landing source tables as snapshots.

Nothing here ever deletes or overwrites a folder. Every write goes to a new
attempt folder, ``<folder>/attempt=<UTC time>-<random>``; an attempt counts once
Spark's commit protocol has written its ``_SUCCESS`` marker, and readers take
the latest committed attempt. A failed attempt leaves at most uncommitted
files that no reader looks at, and a rerun simply adds a newer attempt.

A profile store lives under one root folder with one folder per run date,
``<root>/as_of=YYYY-MM-DD``. The snapshot of a run date is always built from
the latest committed snapshot of an earlier date (or the initial table), so:

- the snapshot being read is never written;
- rerunning a date, after a failure or a success, rebuilds the same snapshot
  from the same base and never applies a day twice.

Folders are listed through the Hadoop FileSystem of the path, so this works on
any file system the cluster mounts (HDFS, object stores, local).
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerotag.functions.dates import DateLike, as_date
from aerotag.sources.ranges import JdbcSource, TableSource
from aerotag.sources.tables import conform

_DIR = re.compile(r"^as_of=(\d{4}-\d{2}-\d{2})$")
_ATTEMPT = re.compile(r"^attempt=(.+)$")
SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def path_is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as the file stream source takes it: a folder, or a pattern that matches one file alone."""
    return f"{path[:-1]}[{path[-1]}]" if path_is_file(spark, path) else path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme and authority, as listings return paths."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching the glob ``pattern`` (one listing call)."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else [st.getPath().toString() for st in found]


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def new_attempt_name() -> str:
    """``attempt=<UTC time>-<random>``: later attempts sort after earlier ones."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"attempt={stamp}-{uuid.uuid4().hex[:8]}"


class Attempts:
    """The write attempts of one logical output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def committed(self) -> list[str]:
        """Paths of committed attempts, oldest first (one glob for their commit markers)."""
        markers = glob_paths(self.spark, f"{self.folder}/attempt=*/{SUCCESS_MARKER}")
        names = sorted(m.rsplit("/", 2)[-2] for m in markers)
        return [f"{self.folder}/{n}" for n in names if _ATTEMPT.match(n)]

    def latest(self) -> str | None:
        done = self.committed()
        return done[-1] if done else None

    def new(self) -> str:
        return f"{self.folder}/{new_attempt_name()}"

    def write_parquet(self, df: DataFrame) -> str:
        """Write ``df`` as a new attempt and return its path."""
        path = self.new()
        df.write.parquet(path)
        return path


class SnapshotStore:
    """Dated snapshots of one keyed store under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, name: str = "store"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.name = name

    def path(self, day: DateLike) -> str:
        """Folder holding the attempts of the snapshot of ``day``."""
        return f"{self.root}/as_of={as_date(day).isoformat()}"

    def attempts(self, day: DateLike) -> Attempts:
        return Attempts(self.spark, self.path(day))

    def snapshot_path(self, day: DateLike) -> str | None:
        """The committed snapshot of ``day`` (its latest attempt), if any."""
        return self.attempts(day).latest()

    def is_complete(self, day: DateLike) -> bool:
        return self.snapshot_path(day) is not None

    def completed(self) -> list[dt.date]:
        """Run dates with a committed snapshot, ascending (one glob for all commit markers)."""
        days = set()
        for marker in glob_paths(self.spark, f"{self.root}/as_of=*/attempt=*/{SUCCESS_MARKER}"):
            m = _DIR.match(marker.rsplit("/", 3)[-3])
            if m:
                days.add(dt.date.fromisoformat(m.group(1)))
        return sorted(days)

    def latest_before(self, day: DateLike) -> dt.date | None:
        earlier = [d for d in self.completed() if d < as_date(day)]
        return earlier[-1] if earlier else None

    def read(self, day: DateLike) -> DataFrame:
        path = self.snapshot_path(day)
        if path is None:
            raise FileNotFoundError(f"{self.name}: no committed snapshot for {as_date(day)} under {self.root}")
        return conform(self.spark.read.parquet(path), self.schema, self.name)

    def base_for(self, day: DateLike, initial: DataFrame) -> DataFrame:
        """The store as it stood before ``day``: the latest earlier snapshot, else ``initial``."""
        prev = self.latest_before(day)
        return self.read(prev) if prev is not None else conform(initial, self.schema, self.name)

    def write(self, day: DateLike, snapshot: DataFrame) -> str:
        """Write the snapshot of ``day`` as a new attempt; readers switch to it once committed."""
        return self.attempts(day).write_parquet(conform(snapshot, self.schema, self.name))


def land_snapshot(
    spark: SparkSession,
    source: TableSource,
    declared: T.StructType,
    name: str,
    target: str | None = None,
    id_column: str | None = None,
    lower: int = 1,
    upper: int = 1,
    num_partitions: int = 1,
    spread: bool = False,
) -> DataFrame:
    """Read a source table against its declared schema, optionally writing it to ``target`` (a new folder).

    With ``id_column`` a database source is read in ``num_partitions`` parallel id
    ranges between ``lower`` and ``upper``; the ranges only split the read, rows
    outside the bounds and NULL ids are kept. With ``spread`` the ranges follow how
    the ids are spread instead of the bounds. Parquet sources are split by file
    and row group instead. The row multiset of the result equals the source.
    """
    if isinstance(source, JdbcSource) and id_column is not None:
        df = source.read(spark, declared, name, column=id_column, lower=lower, upper=upper, num_partitions=num_partitions, spread=spread)
    else:
        df = source.read(spark, declared, name)
    if target is not None:
        df.write.parquet(target)
    return df


# A landed table as DuckDB SQL: every source row, declared columns in order.
LANDED_TABLE_SQL = "SELECT {columns} FROM {table}"


def landed_table_sql(table: str, declared: T.StructType) -> str:
    return LANDED_TABLE_SQL.format(columns=", ".join(f.name for f in declared.fields), table=table)
