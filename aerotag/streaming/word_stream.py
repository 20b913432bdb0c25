"""Streaming word counts with Structured Streaming.

Per-second counts (``start_per_second_counts``): lines are grouped by the whole
second of their arrival time (``received_at``), so a batch is the set of lines
that arrived in [s, s+1). The stream itself is stateless: every micro-batch
counts (second, word) pairs with a partially aggregated ``groupBy`` and writes
them to a new attempt folder of its micro-batch. A replayed micro-batch whose
output is already committed is skipped, and readers take exactly one committed
attempt per micro-batch, so a replay never doubles a count. The query checkpoint
records which input was committed, so a restart neither loses nor repeats a
micro-batch. Lines that
arrive late (in a later micro-batch than other lines of their second) simply
add a second partial row; ``read_per_second_counts`` sums partial rows per
(second, word), which gives exact counts without any watermark dropping data.

Running totals (``start_running_totals``): a stateful streaming aggregation
keeps per-word totals in the checkpointed state store; in update mode each
micro-batch emits only the words it changed, written to the sink the same way.
``read_running_totals`` takes, per word, the total from the latest micro-batch.

Per-batch counts (``start_batch_counts``): lines from a socket
(``aerotag.streaming.socket_source``) carry the number of the second they arrived in,
and words are counted within it. Written and read as above.

Sink layout: micro-batches are grouped in buckets of ``BATCHES_PER_BUCKET``
(``<sink>/bucket=<b>/batch_id=<n>/attempt=<id>``). A long-running stream with a
one-second trigger writes 86,400 micro-batches a day, so ``compact_*`` folds
every completed bucket into one table (``<sink>/compacted/upto=<b>``, again as a
new attempt; nothing is deleted), and readers take the latest compaction plus
only the buckets after it, listing bucket folders rather than every batch.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerotag.functions.tokens import split_tokens
from aerotag.sources import schemas
from aerotag.sources.snapshots import SUCCESS_MARKER, Attempts, glob_paths, qualified, stream_path, subfolders

# Micro-batches per sink bucket.
BATCHES_PER_BUCKET = 1000

# Sink layout columns, all from folder names: bucket, micro-batch id, write attempt.
_SINK_KEYS = [
    T.StructField("bucket", T.LongType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("attempt", T.StringType(), True),
]
_BUCKET = re.compile(r"^bucket=(\d+)$")
_UPTO = re.compile(r"^upto=(\d+)$")

PER_SECOND_SCHEMA = T.StructType(
    [
        T.StructField("batch_start", T.TimestampNTZType(), True),
        T.StructField("word", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
    ]
    + _SINK_KEYS
)

PER_BATCH_SCHEMA = T.StructType(
    [T.StructField("arrival", T.LongType(), True), T.StructField("word", T.StringType(), True), T.StructField("count", T.LongType(), True)]
    + _SINK_KEYS
)

TOTALS_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType(), True), T.StructField("count", T.LongType(), True)] + _SINK_KEYS
)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_line_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream text lines from Parquet files arriving under ``path``, with the declared schema.

    A micro-batch takes at most so many files, or files of about so many bytes; set one of the two.
    """
    path = stream_path(spark, path)
    reader = spark.readStream.schema(schemas.TEXT_LINES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def per_second_counts(lines: DataFrame) -> DataFrame:
    """Counts of each token per whole arrival second (batch or streaming lines)."""
    return (
        lines.select(
            F.date_trunc("second", F.col("received_at")).cast("timestamp_ntz").alias("batch_start"),
            F.explode(split_tokens("value")).alias("word"),
        )
        .groupBy("batch_start", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _sink_writer(sink: str, shape, batches_per_bucket: int = BATCHES_PER_BUCKET):
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{sink}/bucket={batch_id // batches_per_bucket}/batch_id={batch_id}"
        # A replayed batch is written again: Spark needs its state computed, and readers take the latest attempt.
        Attempts(batch.sparkSession, folder).write_parquet(shape(batch))

    return write


def _buckets(spark: SparkSession, sink: str) -> list[int]:
    return sorted(int(m.group(1)) for m in map(_BUCKET.match, subfolders(spark, sink)) if m)


def _latest_compaction(spark: SparkSession, sink: str) -> tuple[int, str] | None:
    """(last bucket folded, path) of the newest committed compaction, if any."""
    best = None
    for name in subfolders(spark, f"{sink}/compacted"):
        m = _UPTO.match(name)
        path = Attempts(spark, f"{sink}/compacted/{name}").latest() if m else None
        if path is not None and (best is None or int(m.group(1)) > best[0]):
            best = (int(m.group(1)), path)
    return best


def _batches(spark: SparkSession, sink: str, schema: T.StructType, buckets: list[int]) -> DataFrame | None:
    """Rows of the latest committed attempt of every micro-batch in ``buckets``.

    One glob per bucket finds the commit markers; exactly one attempt folder per
    micro-batch is then read, so uncommitted attempts are never read and no
    deduplication is needed.
    """
    chosen: dict[str, str] = {}
    for b in buckets:
        for marker in glob_paths(spark, f"{sink}/bucket={b}/batch_id=*/attempt=*/{SUCCESS_MARKER}"):
            attempt = marker.rsplit("/", 1)[0]
            batch = attempt.rsplit("/", 1)[0]
            chosen[batch] = max(chosen.get(batch, ""), attempt)
    if not chosen:
        return None
    return spark.read.schema(schema).option("basePath", qualified(spark, sink)).parquet(*sorted(chosen.values()))


def _combined(spark: SparkSession, sink: str, schema: T.StructType, columns: list[str], fold, upto: int | None = None) -> DataFrame:
    """The latest compaction plus the micro-batches after it (up to bucket ``upto``), folded."""
    compaction = _latest_compaction(spark, sink)
    after = compaction[0] if compaction is not None else -1
    buckets = [b for b in _buckets(spark, sink) if b > after and (upto is None or b <= upto)]
    pieces = []
    if compaction is not None:
        pieces.append(spark.read.parquet(compaction[1]).select(columns))
    fresh = _batches(spark, sink, schema, buckets)
    if fresh is not None:
        pieces.append(fresh.select(columns))
    if not pieces:
        empty = spark.createDataFrame([], schema).select(columns)
        return fold(empty)
    rows = pieces[0]
    for piece in pieces[1:]:
        rows = rows.unionByName(piece)
    return fold(rows)


def _compact(spark: SparkSession, sink: str, schema: T.StructType, columns: list[str], fold) -> str | None:
    """Fold every completed bucket (all but the newest) into a new compaction."""
    buckets = _buckets(spark, sink)
    if len(buckets) < 2:
        return None
    upto = buckets[-2]
    previous = _latest_compaction(spark, sink)
    if previous is not None and previous[0] >= upto:
        return previous[1]
    return Attempts(spark, f"{sink}/compacted/upto={upto}").write_parquet(
        _combined(spark, sink, schema, columns, fold, upto=upto)
    )


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_per_second_counts(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: str | None = "1 second",
    batches_per_bucket: int = BATCHES_PER_BUCKET,
) -> StreamingQuery:
    """Start the per-second word count; ``trigger=None`` processes what is there and stops."""
    write = _sink_writer(sink, per_second_counts, batches_per_bucket)
    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_console_counts(lines: DataFrame, rows: int = 10, trigger: str | None = "1 second") -> StreamingQuery:
    """Print the first ``rows`` counts of every micro-batch, as an interactive feed."""
    counts = per_batch_counts if "batch_id" in lines.columns else per_second_counts

    def show(batch: DataFrame, batch_id: int) -> None:
        counts(batch).show(rows, truncate=False)

    return _trigger(lines.writeStream.foreachBatch(show), trigger).start()


_PER_SECOND_COLUMNS = ["batch_start", "word", "count"]


def _fold_per_second(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count"))


def read_per_second_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The per-second counts written so far: batch_start, word, count."""
    return _combined(spark, sink, PER_SECOND_SCHEMA, _PER_SECOND_COLUMNS, _fold_per_second)


def compact_per_second_counts(spark: SparkSession, sink: str) -> str | None:
    """Fold the completed buckets of a per-second sink into one table; returns its path."""
    return _compact(spark, sink, PER_SECOND_SCHEMA, _PER_SECOND_COLUMNS, _fold_per_second)


def per_batch_counts(lines: DataFrame) -> DataFrame:
    """Counts of each token among the lines of one arrival batch (batch or streaming lines)."""
    return lines.select(F.col("batch_id").alias("arrival"), F.explode(split_tokens("value")).alias("word")).groupBy("arrival", "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def start_batch_counts(lines: DataFrame, sink: str, checkpoint: str, trigger: str | None = "1 second") -> StreamingQuery:
    """Start the word count of lines from a socket; it runs until stopped, or to the end of the log with ``trigger=None``."""
    writer = lines.writeStream.foreachBatch(_sink_writer(sink, per_batch_counts)).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


_PER_BATCH_COLUMNS = ["arrival", "word", "count"]


def _fold_per_batch(rows: DataFrame) -> DataFrame:
    return rows.groupBy("arrival", "word").agg(F.sum("count").cast("bigint").alias("count"))


def read_batch_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The counts of socket lines written so far: batch_id, word, count."""
    return _combined(spark, sink, PER_BATCH_SCHEMA, _PER_BATCH_COLUMNS, _fold_per_batch).withColumnRenamed("arrival", "batch_id")


def compact_batch_counts(spark: SparkSession, sink: str) -> str | None:
    """Fold the completed buckets of a per-batch sink into one table; returns its path."""
    return _compact(spark, sink, PER_BATCH_SCHEMA, _PER_BATCH_COLUMNS, _fold_per_batch)


def running_totals(lines: DataFrame) -> DataFrame:
    """Per-word totals over every line read so far (a stateful streaming aggregation)."""
    return lines.select(F.explode(split_tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def start_running_totals(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: str | None = "1 second",
    batches_per_bucket: int = BATCHES_PER_BUCKET,
) -> StreamingQuery:
    """Start the running-total word count; state lives in the checkpoint.

    The RocksDB state store is chosen when the session names none, so state can
    exceed executor memory. Every state partition writes its own changed totals:
    ``spark.sql.shuffle.partitions`` at the first start sets how many there are, and
    ``compact_running_totals`` folds the small files.
    """
    spark = lines.sparkSession
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)

    writer = (
        running_totals(lines)
        .writeStream.outputMode("update")
        .foreachBatch(_sink_writer(sink, lambda batch: batch, batches_per_bucket))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


_TOTALS_COLUMNS = ["word", "count", "batch_id"]


def _fold_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"), F.max("batch_id").alias("batch_id"))


def read_running_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Latest total per word: word, count."""
    return _combined(spark, sink, TOTALS_SCHEMA, _TOTALS_COLUMNS, _fold_totals).select("word", "count")


def compact_running_totals(spark: SparkSession, sink: str) -> str | None:
    """Fold the completed buckets of a running-total sink into one table; returns its path."""
    return _compact(spark, sink, TOTALS_SCHEMA, _TOTALS_COLUMNS, _fold_totals)


# The per-second counts over the whole table as DuckDB SQL.
STREAM_WORD_COUNT_SQL = """
SELECT date_trunc('second', received_at) AS batch_start, token AS word, count(*) AS count
FROM (
  SELECT received_at, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                                  ELSE string_split(rtrim(value, ' '), ' ') END) AS token
  FROM text_lines
) t
GROUP BY 1, 2
"""

# The counts of socket lines as DuckDB SQL.
SOCKET_WORD_COUNT_SQL = """
SELECT batch_id, token AS word, count(*) AS count
FROM (
  SELECT batch_id, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                               ELSE string_split(rtrim(value, ' '), ' ') END) AS token
  FROM socket_lines
) t
GROUP BY 1, 2
"""
