"""A dated keyed store that rewrites only what changed.

``SnapshotStore`` writes the whole store for every date, which suits tags that touch most
documents. A few patches to a large store touch little of it. Here documents are dealt into buckets by the
hash of their key, and the store of a date is a manifest: a small table that names the folder of each
bucket. An update reads and writes the buckets its changes fall in, and its manifest points to
the earlier folders for all others. Dates before stay readable as they were, and a rerun of
a date starts from the date before it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotag.functions.dates import DateLike
from aerotag.sources.snapshots import Attempts, SnapshotStore, subfolders
from aerotag.sources.tables import conform

BUCKET = "store_bucket"
# One row for each bucket that holds documents; folders are relative to the store's data folder.
MANIFEST = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("buckets", T.LongType()), T.StructField("folder", T.StringType())])


class BucketStore:
    """Documents with unique keys under ``root``, in ``buckets`` parts.

    One task writes a bucket, so choose their number for buckets of some hundred megabytes. It is
    fixed by the first update; later ones go by the manifest.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "id", buckets: int = 256, name: str = "store"):
        self.spark, self.schema, self.key, self.buckets, self.name = spark, schema, key, buckets, name
        self.manifests = SnapshotStore(spark, f"{root}/manifest", MANIFEST, f"{name} manifest")
        self.data = Attempts(spark, f"{root}/data")

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).alias(BUCKET)

    def folders(self, day: DateLike) -> dict[int, str]:
        """The folder of each bucket on ``day``."""
        return {r.bucket: r.folder for r in self.manifests.read(day).collect()}

    def _documents(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.data.folder}/{f}" for f in sorted(folders)))

    def read(self, day: DateLike) -> DataFrame:
        """All documents as of ``day``."""
        return self._documents(list(self.folders(day).values()))

    def update(self, day: DateLike, initial: DataFrame, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Write the store of ``day``: ``merge(documents, changes)`` on the store of the latest date before.

        Without an earlier date the documents are ``initial``, and all of them are written. Otherwise
        ``merge`` gets the documents of the buckets that hold a key of ``changes`` and must leave documents
        without changes alone. Returns the buckets written.
        """
        before = self.manifests.latest_before(day)
        kept, buckets = {}, self.buckets
        if before is None:
            documents = conform(initial, self.schema, self.name)
        else:
            kept = self.folders(before)
            if kept:
                buckets = self.manifests.read(before).first().buckets
            touched = {r[0] for r in changes.select(self._bucket(buckets)).distinct().collect()}
            documents = self._documents([kept.pop(b) for b in touched if b in kept])
        merged = conform(merge(documents, changes), self.schema, self.name)
        path = self.data.new()
        merged.select("*", self._bucket(buckets)).repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
        written = {int(f.split("=")[1]): f"{path.rsplit('/', 1)[1]}/{f}" for f in subfolders(self.spark, path) if f.startswith(f"{BUCKET}=")}
        entries = [(b, buckets, folder) for b, folder in sorted((kept | written).items())]
        self.manifests.write(day, self.spark.createDataFrame(entries, MANIFEST).coalesce(1))
        return sorted(written)
