"""Reading source tables against their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotag.sources import schemas


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str = "table") -> None:
    """Raise SchemaMismatch unless every declared column exists with the declared type.

    Extra source columns are allowed; they are pruned by the reader.
    """
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def conform(df: DataFrame, declared: T.StructType, table: str = "table") -> DataFrame:
    """Check ``df`` against ``declared`` and project exactly the declared columns, in order."""
    check_schema(df.schema, declared, table)
    return df.select([F.col(f.name) for f in declared.fields])


# Schema checks already passed in this process: (path, declared schema, listing) keys.
_CHECKED: set[tuple] = set()


def file_versions(spark: SparkSession, path: str) -> tuple:
    """(name, length, modification time, is folder) of a file, or of a folder's entries."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple(
        sorted((st.getPath().getName(), st.getLen(), st.getModificationTime(), st.isDirectory()) for st in fs.listStatus(p))
    )


def read_table(spark: SparkSession, path: str, declared: T.StructType, table: str | None = None) -> DataFrame:
    """Read one Parquet table and conform it to its declared schema.

    The check reads the Parquet footer (a small Spark job). It is remembered for
    the same path and listing (the file, or the folder's entries, with their
    lengths and modification times), so later reads of an unchanged table use
    the declared schema directly; any visible change to the files checks again.
    The projection keeps the scan's ReadSchema to the declared columns, and later
    projections prune further.
    """
    key = (path, declared.json(), file_versions(spark, path))
    if key in _CHECKED:
        return spark.read.schema(declared).parquet(path)
    df = conform(spark.read.parquet(path), declared, table or os.path.basename(path))
    _CHECKED.add(key)
    return df


class SourceTables:
    """Readers of the source tables, each conformed to its declared schema."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError

    def issuers(self) -> DataFrame:
        return self.read("tblagentinfo")

    def cards(self) -> DataFrame:
        return self.read("tbldragoncard")

    def bindings(self) -> DataFrame:
        return self.read("tb_bindrecord")

    def orders(self) -> DataFrame:
        return self.read("tb_order")

    def order_details(self) -> DataFrame:
        return self.read("tb_order_cip")

    def text_lines(self) -> DataFrame:
        return self.read("text_lines")

    def user_profiles(self) -> DataFrame:
        return self.read("dmp_user")

    def service_profiles(self) -> DataFrame:
        return self.read("cip_user")

    def user_profile_patches(self) -> DataFrame:
        return self.read("dmp_user_patch")


class TableFolder(SourceTables):
    """A folder holding one ``<name>.parquet`` (file or folder) per source table.

    ``orders``: the order table landed otherwise, such as by day, to read in place of its file.
    """

    def __init__(self, spark: SparkSession, root: str, orders: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landed_orders = orders

    def orders(self) -> DataFrame:
        return super().orders() if self.landed_orders is None else self.landed_orders

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.TABLES[name], name)


class CatalogTables(SourceTables):
    """Source tables registered in the session catalog (optionally in one database)."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database

    def read(self, name: str) -> DataFrame:
        qualified = f"{self.database}.{name}" if self.database else name
        return conform(self.spark.table(qualified), schemas.TABLES[name], name)
