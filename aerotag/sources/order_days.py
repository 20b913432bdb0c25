"""Orders landed by day, so that jobs on recent orders read little else.

``write_by_day`` lands the order table in one folder per month, in files of few days
sorted by day. A filter made by ``placed_between`` prunes whole months before any file
is opened, and the other days of the months it reads by the files' own statistics. On
an order table landed otherwise it filters by the order time alone.

``land_by_day`` keeps such a copy up to date: it notes which files it has landed and lands
new ones alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotag.functions import dates
from aerotag.sources import schemas
from aerotag.sources.snapshots import Attempts, path_is_file
from aerotag.sources.tables import conform, file_versions

ORDER_MONTH, ORDER_DAY = "order_month", "order_day"
ORDERS_BY_DAY = T.StructType([*schemas.ORDERS.fields, T.StructField(ORDER_DAY, T.DateType()), T.StructField(ORDER_MONTH, T.DateType())])

# What has been landed: the landing a file belongs to, the folder with its rows, and its name, size and time.
LEDGER = "start int, path string, file string, size long, changed string"


def write_by_day(orders: DataFrame, path: str) -> None:
    """Write ``orders`` to ``path`` (a new folder); undated orders get a folder of their own.

    Ranges of days are dealt out with the id, so one busy day fills several tasks.
    """
    dated = orders.withColumn(ORDER_DAY, F.to_date("cdate")).withColumn(ORDER_MONTH, F.trunc(ORDER_DAY, "month"))
    dated.repartitionByRange(ORDER_DAY, "id").sortWithinPartitions(ORDER_MONTH, ORDER_DAY).write.partitionBy(ORDER_MONTH).parquet(path)


def read_by_day(spark: SparkSession, *paths: str) -> DataFrame:
    """Orders that ``write_by_day`` landed, with their day and the first day of its month.

    Several ``paths`` must lie in one folder.
    """
    reader = spark.read.schema(ORDERS_BY_DAY)
    if len(paths) > 1:
        reader = reader.option("basePath", paths[0].rsplit("/", 1)[0])
    return reader.parquet(*paths).select(*ORDERS_BY_DAY.names)


def land_by_day(spark: SparkSession, source: str, root: str) -> list[str]:
    """Land the Parquet files of ``source`` by day below ``root``; returns the folders that hold all of them.

    Only files that no earlier call has landed are read. If one that was landed has changed or
    gone, everything is landed anew. A ledger entry, written after the rows, makes them
    count: a call that fails adds nothing.
    """
    ledger = Attempts(spark, f"{root}/ledger")
    now = {(name, size, str(changed)) for name, size, changed, folder in file_versions(spark, source) if not folder and name[0] not in "_."}
    entries = spark.read.schema(LEDGER).parquet(*ledger.committed()).collect() if ledger.latest() else []
    start = max((e["start"] for e in entries), default=0)
    kept = [e for e in entries if e["start"] == start]
    landed = {(e["file"], e["size"], e["changed"]) for e in kept}
    if not landed <= now:
        start, kept, landed = start + 1, [], set()
    paths = sorted({e["path"] for e in kept})
    if new := sorted(now - landed):
        files = [source] if path_is_file(spark, source) else [f"{source}/{name}" for name, *_ in new]
        path = Attempts(spark, f"{root}/orders").new()
        write_by_day(conform(spark.read.parquet(*files), schemas.ORDERS, "tb_order"), path)
        ledger.write_parquet(spark.createDataFrame([(start, path, *f) for f in new], LEDGER).coalesce(1))
        paths.append(path)
    return paths


def placed_between(orders: DataFrame, first: dates.DateLike, last: dates.DateLike | None = None) -> Column:
    """Whether an order of ``orders`` was placed on days ``first``..``last`` (no end if None)."""
    time, first = F.col("cdate"), dates.as_date(first)
    placed = dates.on_or_after_day(time, first) if last is None else dates.within_days(time, first, last)
    if {ORDER_DAY, ORDER_MONTH} <= set(orders.columns):
        placed &= (F.col(ORDER_MONTH) >= F.lit(first.replace(day=1))) & (F.col(ORDER_DAY) >= F.lit(first))
        if last is not None:
            end = F.lit(dates.as_date(last))
            placed &= (F.col(ORDER_MONTH) <= end) & (F.col(ORDER_DAY) <= end)
    return placed
