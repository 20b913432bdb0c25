"""What the tests share: test tables, DuckDB over them, and rows in an order to compare."""

from __future__ import annotations

import math
import os

import duckdb

from aerotag.sources.schemas import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every project table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, sql: str, folder: str) -> None:
    got = canonical(df.collect())
    expected = canonical(duck(folder).execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected


def rows(df) -> list[tuple]:
    return canonical(df.collect())


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
