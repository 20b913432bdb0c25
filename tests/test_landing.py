"""Landing tables and orders: what is read again, what readers see, and what a rerun adds."""

from __future__ import annotations

import datetime as dt

import pytest

from aerotag.operators import usage
from aerotag.plans import jobs
from aerotag.sources import landing, schemas
from aerotag.sources.order_days import land_by_day, placed_between, read_by_day
from aerotag.sources.ranges import JdbcSource, ParquetSource, even_edges, range_predicates
from aerotag.sources.snapshots import glob_paths
from aerotag.sources.tables import SchemaMismatch
from aerotag.streaming import order_landing
from helpers import rows


def order(i, day="2025-03-01", user=1):
    return (i, f"n{i}", user, "3", dt.datetime.fromisoformat(f"{day} 08:00:00") if day else None, 1.0, 1, None)


@pytest.fixture
def deliver(spark, scratch):
    """Adds a delivery of orders to a folder of files."""

    def add(*orders):
        spark.createDataFrame(orders, schemas.ORDERS).coalesce(1).write.mode("append").parquet(f"{scratch}/arriving")
        return f"{scratch}/arriving"

    return add


def test_orders_are_landed_once(spark, scratch, deliver):
    source = deliver(order(1), order(1), order(5, None), order(3, "2100-01-01"))

    def land(checkpoint):
        stream = order_landing.read_order_stream(spark, source)
        order_landing.start_order_landing(stream, f"{scratch}/landed", f"{scratch}/{checkpoint}", trigger=None).awaitTermination()
        return sorted(r.id for r in order_landing.read_landed_orders(spark, f"{scratch}/landed").collect())

    assert land("first") == [1, 3, 5]
    before = set(glob_paths(spark, f"{scratch}/landed/*/*.parquet"))
    deliver(order(5, None), order(4), order(9), order(9))
    assert land("first") == [1, 3, 4, 5, 9]
    after = set(glob_paths(spark, f"{scratch}/landed/*/*.parquet"))
    assert before < after
    assert sorted(r.id for r in spark.read.parquet(*sorted(after - before)).collect()) == [4, 9]
    assert land("second") == [1, 3, 4, 5, 9]  # everything delivered again under a new checkpoint
    spark.createDataFrame([order(10)], schemas.ORDERS).write.parquet(f"{scratch}/landed/attempt=9-unfinished/part")  # no commit marker
    assert land("first") == [1, 3, 4, 5, 9]


def test_small_files_are_landed_as_one_delivery(spark, scratch):
    for i in range(3):
        spark.createDataFrame([order(i), order(i + 1)], schemas.ORDERS).coalesce(1).write.mode("append").parquet(f"{scratch}/tb_order.parquet")
    assert sorted(r.id for r in jobs.land_new_orders(spark, scratch).collect()) == [0, 1, 2, 3]
    root = jobs.work_dir(spark, scratch, "land_new_orders", "tb_order")
    assert len(glob_paths(spark, f"{root}/orders/attempt=*")) == 1


def test_only_new_files_are_landed_by_day(spark, scratch, deliver):
    source, root = deliver(order(1), order(1), order(2, None)), f"{scratch}/by-day"
    first = land_by_day(spark, source, root)
    assert len(first) == 1 and land_by_day(spark, source, root) == first
    deliver(order(3, "2025-04-02", user=2))
    both = land_by_day(spark, source, root)
    assert both[0] == first[0] and len(both) == 2
    assert [r.id for r in read_by_day(spark, both[1]).collect()] == [3]
    orders = read_by_day(spark, *both)
    assert sorted(r.id for r in orders.collect()) == [1, 1, 2, 3]
    assert [r.id for r in orders.where(placed_between(orders, "2025-04-01")).collect()] == [3]
    assert rows(usage.usage_counts(orders, "2025-04-02")) == [(1, "3", 2), (2, "3", 1)]
    spark.createDataFrame([order(7)], schemas.ORDERS).write.mode("overwrite").parquet(source)  # earlier files are gone
    assert [r.id for r in read_by_day(spark, *land_by_day(spark, source, root)).collect()] == [7]


@pytest.fixture
def sources(spark, scratch):
    tables = {
        "tb_bindrecord": ([(1, 1, "a", None), (4, None, None, None)], schemas.BINDINGS),
        "tbldragoncard": ([], schemas.CARDS),
        "tblagentinfo": ([(-1, None, None), (7, "x", None), (7, "y", None)], schemas.ISSUERS),
        "tb_order": ([order(2), order(2), order(3)], schemas.ORDERS),
        "tb_order_cip": ([(8, "n2", "11", 1, None)], schemas.ORDER_DETAILS),
    }
    for name, (made, schema) in tables.items():
        spark.createDataFrame(made, schema).coalesce(1).write.parquet(f"{scratch}/tables/{name}.parquet")
    return {name: ParquetSource(f"{scratch}/tables/{name}.parquet") for name in tables}


def test_tables_are_landed_together(spark, scratch, sources):
    root = f"{scratch}/landed"
    figures = [("tb_bindrecord", 2, 2, 1, 4), ("tb_order", 3, 2, 2, 3), ("tb_order_cip", 1, 1, 8, 8), ("tblagentinfo", 3, 2, -1, 7), ("tbldragoncard", 0, 0, None, None)]
    assert rows(landing.land_source_tables(spark, sources, root).drop("path", "version")) == sorted(figures, key=repr)
    first = landing.LandedTables(spark, root)
    assert rows(first.orders()) == rows(spark.read.parquet(sources["tb_order"].path))

    spark.createDataFrame([order(9)], schemas.ORDERS).write.mode("append").parquet(sources["tb_order"].path)
    landing.land_source_tables(spark, sources, root)
    second = landing.LandedTables(spark, root)
    assert second.orders().count() == 4 and first.orders().count() == 3
    assert {n for n in sources if first.paths[n] != second.paths[n]} == {"tb_order"}

    spark.createDataFrame([(1, "x")], "id long, order_no string").write.mode("overwrite").parquet(sources["tb_order_cip"].path)
    with pytest.raises(SchemaMismatch):
        landing.land_source_tables(spark, sources, root)
    assert landing.LandedTables(spark, root).paths == second.paths  # a failed run is never seen


def test_ranges_follow_the_spread_of_ids(spark, monkeypatch):
    """Most ids are low, a few lie near three billion."""
    ids = [*range(1, 9001), *range(2_900_000_000, 2_900_001_000)]
    spark.createDataFrame([(i,) for i in ids], "id long").createOrReplaceTempView("spread_ids")
    # Made-up URL; Spark answers the queries in place of a database.
    monkeypatch.setattr(type(spark.read), "jdbc", lambda self, url, table, **kw: spark.sql(f"SELECT * FROM {table}"))
    counts = JdbcSource("jdbc:mysql://db/x", "spread_ids").id_counts(spark, "id", 1_000_000)
    assert sum(n for _, n in counts) == len(ids)
    predicates = range_predicates("id", 0, 0, 10, edges=even_edges([(i, 1) for i in ids], 10))
    sizes = [spark.table("spread_ids").where(p).count() for p in predicates]
    assert sizes == [1000] * 10
    assert even_edges([], 5) == [] and even_edges([(3, 10)], 5) == []
