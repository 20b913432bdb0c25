"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotag.session import shared_work_dir


def _saved(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) of every id that an edge joins to another; component is the smallest id reached.

    Edges may repeat, run either way, join an id to itself or hold nulls (ignored).
    Alternates two star steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest of them. Paths halve in
    each round, so a chain of n links takes about log(n) rounds. Each round is
    written to the shared work folder, so a lost executor repeats one at most.
    """
    folder = f"{shared_work_dir(edges.sparkSession)}/components"
    greater, smaller = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = edges.where(F.col(a) != F.col(b)).select(greater, smaller).distinct()
    edges, mark = _saved(edges, folder), None
    while mark != (found := _mark(edges)):
        mark = found
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = _saved(large, folder)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _saved(small.union(least).distinct(), folder)
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
