"""Cutting lineage between the steps of an operator, in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotag.session import shared_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so a lost executor never makes them run ``df`` again.
    """
    path = f"{shared_work_dir(df.sparkSession)}/text-steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as ``saved`` gives it; the new folder goes when the block ends.

    What the block makes of it must be written by then.
    """
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/text-steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def whole_text(column: str = "text") -> Column:
    """The text column as a string; a null text counts as an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
