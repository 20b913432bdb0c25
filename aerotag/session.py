"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows of a dimension side that may be broadcast to every task.
# The issuer table holds a few hundred rows; a side past the bound is joined by
# shuffle instead, so a table that grows unexpectedly never swamps executors.
DEFAULT_BROADCAST_ROWS = 200_000


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, profile snapshots and cut lineage all live under it, so
    they survive the loss of any executor. Raises if the session names none.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


# Size proofs already made in this process: (plan, input file versions) -> row bound.
_PROVEN: dict[tuple, int] = {}


def _file_versions(df: DataFrame) -> tuple | None:
    """(path, length, modification time) of every input file, or None if not file-based."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    versions = []
    for name in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(conf).getFileStatus(path)
        versions.append((name, status.getLen(), status.getModificationTime()))
    return tuple(versions)


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, reading at most ``max_rows + 1``.

    For file-based plans the proof is remembered for the same plan over the same
    file versions (path, length, modification time), so repeated jobs over an
    unchanged table do not count it again; any rewritten file is counted anew.
    """
    versions = _file_versions(df)
    key = (df.semanticHash(), versions) if versions is not None else None
    if key is not None and _PROVEN.get(key, -1) >= 0:
        return _PROVEN[key] <= max_rows
    rows = df.limit(max_rows + 1).count()
    if key is not None and rows <= max_rows:
        _PROVEN[key] = rows
    return rows <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, proof: DataFrame | None = None) -> DataFrame:
    """Hint ``df`` for broadcast only after proving it holds at most ``max_rows`` rows.

    The proof counts at most ``max_rows + 1`` rows of ``proof`` (default ``df``
    itself); pass as ``proof`` a plain scan that ``df`` cannot outgrow, such as
    the table a grouped ``df`` is built from. Past the bound ``df`` is returned
    unhinted and the join falls back to a shuffle join (which adaptive execution
    may still turn into a broadcast from measured sizes).
    """
    if has_at_most(proof if proof is not None else df, max_rows):
        return F.broadcast(df)
    return df
