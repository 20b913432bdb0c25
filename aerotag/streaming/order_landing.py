"""Landing orders as they arrive, each order row once.

Deliveries may overlap, repeat and come in any order. Each is landed by one commit, with
the rows whose id no earlier commit has; landed rows are never written again, and readers
see a delivery whole or not at all. What has been landed decides, not the stream's own
bookkeeping: a delivery that is replayed after a failure, or under a new checkpoint, adds
nothing. One stream at a time may land below a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerotag.sources import schemas
from aerotag.sources.snapshots import Attempts, stream_path


def read_order_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream orders from Parquet files arriving under ``path``, with the declared schema.

    A delivery takes at most so many files, or files of about so many bytes; set one of the two.
    """
    reader = spark.readStream.schema(schemas.ORDERS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(stream_path(spark, path))


def read_landed_orders(spark: SparkSession, root: str) -> DataFrame:
    """All orders landed below ``root`` so far, one row for each id."""
    paths = Attempts(spark, root).committed()
    return spark.read.schema(schemas.ORDERS).parquet(*paths) if paths else spark.createDataFrame([], schemas.ORDERS)


def land_delivery(orders: DataFrame, root: str) -> None:
    """Land the rows of ``orders`` whose id is new, one for each id, as one commit.

    Only landed ids between the least and the greatest of the delivery are looked at. New
    orders have high ids, and files hold ids in order, so that is little as a rule.
    """
    spark = orders.sparkSession
    low, high = orders.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return
    landed = read_landed_orders(spark, root).where(F.col("id").between(low, high)).select("id")
    fresh = orders.dropDuplicates(["id"]).join(landed, "id", "left_anti").select(*schemas.ORDERS.names)
    Attempts(spark, root).write_parquet(fresh.repartitionByRange("id").sortWithinPartitions("id"))


def start_order_landing(orders: DataFrame, root: str, checkpoint: str, trigger: str | None = "1 minute") -> StreamingQuery:
    """Start landing the stream ``orders`` below ``root``; ``trigger=None`` lands what is there and stops."""
    writer = orders.writeStream.foreachBatch(lambda batch, _: land_delivery(batch, root)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


# Every order once as DuckDB SQL. Rows of one id are copies.
LANDED_ORDERS_SQL = f"SELECT DISTINCT {', '.join(schemas.ORDERS.names)} FROM tb_order"
