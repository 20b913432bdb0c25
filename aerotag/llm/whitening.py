"""Whitened embeddings, from a covariance that is exact in whole numbers.

Entries are rounded down to a grid of whole numbers and shifted by the least of
their dimension. Every dimension is then cut into bit planes, each packed across
rows into 64-bit words. The bits that two planes share, counted and weighted by
the planes' places, add up to the exact product of two dimensions, whatever the
number of rows or their order. The products are centred as whole numbers; only
then do they become floating-point numbers for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Steps of the grid in a unit, the whole number that 0 becomes, and the largest one away from it.
GRID, ORIGIN, FARTHEST = 64, 1_000_000, 2**61
# Planes whose weights differ by less share one sum: it stays below 2**63 for a billion billion bits.
PLACES = 16
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(GRID * vectors.astype(np.float64)), -FARTHEST, FARTHEST).astype(np.int64) + ORIGIN


def bit_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Words by dimension and plane; a word holds one bit of 64 rows. ``numbers`` are not negative."""
    rows = np.zeros((-(-len(numbers) // 64) * 64, numbers.shape[1]), np.int64)
    rows[: len(numbers)] = numbers
    bits = [np.packbits((rows.T >> b & 1).astype(np.uint8), axis=1) for b in range(planes)]
    return np.ascontiguousarray(np.stack(bits, axis=1)).view(np.uint64)


def add_products(sums: np.ndarray, words: np.ndarray) -> None:
    """Add the products of all pairs of dimensions to ``sums``, by group of places and pair."""
    dimensions, planes, _ = words.shape
    for i in range(dimensions):
        for a in range(planes):
            shared = np.bitwise_count(words[i:] & words[i, a]).sum(axis=2, dtype=np.int64)
            for b in range(planes):
                group, place = divmod(a + b, PLACES)
                sums[group, i, i:] += shared[:, b] << place


@dataclass(frozen=True)
class Scatter:
    """Number of vectors, sum of each dimension, and exact n * sum(x*y) - sum(x) * sum(y) of each pair."""

    n: int
    sums: list[int]
    centred: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return (self.centred / self.n**2).astype(float)


def scatter(vectors: DataFrame, column: str, least: list[int], greatest: list[int]) -> Scatter:
    """The scatter of the whole numbers of ``column``, whose entries lie between ``least`` and ``greatest``."""
    dimensions = len(least) + 1  # the last one is 1 for every row, so its products are sums and the count
    planes = max(1, max(int(g - low).bit_length() for low, g in zip(least, greatest, strict=True)))
    groups = (2 * planes - 2) // PLACES + 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((groups, dimensions, dimensions), np.int64)
        for batch in batches:
            if batch.num_rows:
                x = whole_numbers(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
                add_products(sums, bit_planes(np.column_stack([x - np.array(least), np.ones(len(x), np.int64)]), planes))
        group, i, j = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (group, i, j, sums[group, i, j])], ["group", "i", "j", "part"])

    parts = vectors.select(column).mapInArrow(products, "group long, i long, j long, part long")
    total = np.zeros((dimensions, dimensions), dtype=object)
    for row in parts.groupBy("group", "i", "j").agg(F.sum("part").alias("part")).toLocalIterator():
        total[row["i"], row["j"]] += row["part"] << PLACES * row["group"]
    total = np.where(np.tri(dimensions, k=-1, dtype=bool), total.T, total)
    n, sums = total[-1, -1], total[-1, :-1]
    centred = n * total[:-1, :-1] - np.outer(sums, sums)
    return Scatter(n, [s + n * low for s, low in zip(sums, least, strict=True)], centred)


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns: ``most`` at most, none without variance."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = (values > len(values) * np.finfo(float).eps * max(values[0], 0.0))[:most].sum()
    return values[:kept], vectors[:, :kept]


def finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not empty and has neither null nor non-finite entries, as doubles."""
    finite: Column = F.forall(column, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.withColumn(column, F.col(column).cast("array<double>")).where((F.size(column) > 0) & finite)


def whitened(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 32) -> DataFrame:
    """The whitened vectors of a table: one row for each vector and principal component.

    component counts from 1 by falling variance; n is the number of vectors, deviation
    the vector's squared distance from the mean times n squared (null beyond a long),
    whitened its place along the component in standard deviations, explained the
    component's share of all variance, and identity_error the largest difference of the
    whitened covariance from the identity.

    Repeated rows count and return as often as they occur. Vectors that are null, empty
    or not finite are left out, and so are those of another length than most. Components
    without variance are left out: one vector alone, or none, gives no rows. Other
    columns than ``key`` are not carried along.
    """
    rows = finite_vectors(vectors.select(F.col(key), F.col(column)), column)
    length = rows.agg(F.mode(F.size(column), True)).first()[0]
    rows = rows.where(F.size(column) == F.lit(length))
    entries = rows.select(F.posexplode(column).alias("dimension", "entry")).groupBy("dimension")
    ends = entries.agg(F.min("entry").alias("least"), F.max("entry").alias("greatest")).toPandas().sort_values("dimension")
    empty = vectors.sparkSession.createDataFrame([], vectors.select(key).schema).selectExpr("*", *(f"cast(null as {c.split()[1]}) {c.split()[0]}" for c in RESULT.split(", ")))
    if not len(ends):
        return empty
    least, greatest = (whole_numbers(ends[end].to_numpy()).tolist() for end in ("least", "greatest"))
    found = scatter(rows, column, least, greatest)
    covariance = found.covariance
    values, axes = principal_components(covariance, components)
    if not len(values):
        return empty
    n, scaled = found.n, axes / np.sqrt(values)
    identity_error = float(abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max())
    explained = F.array(*(F.lit(float(v)) for v in values / np.trace(covariance)))
    farthest = max(max(n * g - s, s - n * low) for low, g, s in zip(least, greatest, found.sums, strict=True))
    fits = len(least) * farthest**2 < 2**63

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(batch: pd.Series) -> pd.DataFrame:
        x = whole_numbers(np.stack(batch.to_numpy())) if len(batch) else np.zeros((0, len(least)), np.int64)
        away = n * x.astype(np.int64 if fits else object) - np.array(found.sums, np.int64 if fits else object)
        squares = pd.Series((away**2).sum(axis=1), dtype="int64" if fits else object)
        return pd.DataFrame({
            "deviation": squares if fits else squares.map(lambda s: s if s < 2**63 else None).astype("Int64"),
            "whitened": list((away / n).astype(float) @ scaled),
        })

    placed = rows.select(key, project(column).alias("made")).select(key, "made.deviation", F.posexplode("made.whitened").alias("place", "whitened"))
    return placed.select(
        key, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(explained, F.col("place") + 1).alias("explained"), F.lit(identity_error).alias("identity_error"),
    )
