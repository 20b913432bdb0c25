"""Usage tags, order ages and day spans on hand-built orders."""

from __future__ import annotations

import datetime as dt
import glob

from aerotag.operators import counter, usage
from aerotag.sources import schemas
from aerotag.sources.order_days import read_by_day, write_by_day
from helpers import plan_text, rows

AS_OF = dt.date(2024, 1, 25)
T = dt.datetime


def _orders(spark, specs):
    """specs: (user_id, order_no, order_type, cdate); ids are positions."""
    data = [(i, no, user, typ, ts, 10.0, 1, None) for i, (user, no, typ, ts) in enumerate(specs)]
    return spark.createDataFrame(data, schemas.ORDERS)


def _tiers(spark, specs, **kw):
    got = usage.usage_tiers(_orders(spark, specs), AS_OF, "T", **kw).collect()
    return {r.id: r.asDict() for r in got}


def test_thresholds(spark):
    d = T(2024, 1, 20)
    specs = [(1, f"a{i}", "3", d) for i in range(2)] + [(2, f"b{i}", "3", d) for i in range(3)]
    specs += [(3, f"c{i}", "10", d) for i in range(4)] + [(4, f"d{i}", "10", d) for i in range(5)]
    got = _tiers(spark, specs)
    assert got["1*"]["limousineUsage"] == "礼宾车一般使用率"
    assert got["2*"]["limousineUsage"] == "礼宾车高使用率"
    assert got["3*"]["restaurantUsage"] == "机场餐厅一般使用率"
    assert got["4*"]["restaurantUsage"] == "机场餐厅高使用率"
    assert got["1*"]["cipUsage"] is None and got["1*"]["updateTime"] == "T"


def test_age_boundaries_and_future(spark):
    specs = [
        (1, "a", "7", T(2023, 7, 29, 0, 0, 0)),  # age 180: counted
        (2, "b", "7", T(2023, 7, 28, 23, 59, 59)),  # age 181: not counted
        (3, "c", "7", T(2024, 2, 1)),  # future: counted
        (3, "c", "7", T(2100, 2, 1)),  # mistyped year: counted
    ]
    counts = {r.user_id: r["count"] for r in usage.usage_counts(_orders(spark, specs), AS_OF).collect()}
    assert counts == {1: 1, 3: 2}


def test_rows_are_counted_not_orders_and_incomplete_rows_skipped(spark):
    d = T(2024, 1, 20)
    specs = [(1, "same", "4", d)] * 3 + [(1, None, "4", d), (None, "x", "4", d), (1, "y", None, d), (1, "z", "4", None)]
    assert rows(usage.usage_counts(_orders(spark, specs), AS_OF)) == [(1, "4", 3)]
    assert _tiers(spark, specs)["1*"]["vvipUsage"] == "要客通高使用率"


def test_other_types_still_make_a_profile(spark):
    d = T(2024, 1, 20)
    specs = [(5, "a", "99", d), (5, "b", "3 ", d), (5, "c", "03", d)]
    got = _tiers(spark, specs)
    assert set(got) == {"5*"}
    assert all(got["5*"][f] is None for f in schemas.USAGE_FIELDS)
    pivot = rows(usage.usage_count_pivot(_orders(spark, specs), AS_OF))
    assert pivot == [(5, 0, 0, 0, 0, 0)]
    never = _tiers(spark, specs, fill_never=True)["5*"]
    assert never["limousineUsage"] == "从不使用礼宾车" and never["cipUsage"] == "从不使用CIP"


def test_patches_set_only_their_field(spark):
    d = T(2024, 1, 20)
    specs = [(1, "a", "11", d), (1, "b", "7", d), (1, "c", "1", d)]
    got = {r.order_type: r.asDict() for r in usage.usage_tier_patches(_orders(spark, specs), AS_OF, "T").collect()}
    assert got["11"]["parkingUsage"] == "代客泊车一般使用率" and got["11"]["cipUsage"] is None
    assert got["7"]["cipUsage"] == "CIP一般使用率" and got["7"]["parkingUsage"] is None
    assert all(got["1"][f] is None for f in schemas.USAGE_FIELDS)


def test_order_age_ignores_time_of_day(spark):
    specs = [(1, "a", "3", T(2024, 9, 21, 0, 0)), (1, "b", "3", T(2024, 9, 21, 23, 59, 59)), (1, "c", "3", T(2025, 3, 21))]
    got = sorted(r.age_days for r in usage.order_age_days(_orders(spark, specs), dt.date(2025, 3, 20)).collect())
    assert got == [-1, 180, 180]


def test_day_span_strict_dates(spark):
    from pyspark.sql import functions as F

    from aerotag.functions.dates import day_span

    df = spark.createDataFrame(
        [("20240228", "20240301"), ("20240301", "20240228"), ("20240230", "20240301"), ("2024021", "20240301"), ("2024o228", "20240301")],
        "s string, e string",
    )
    got = [r.d for r in df.select(day_span(F.col("s"), F.col("e")).alias("d")).collect()]
    assert got == [2, -2, None, None, None]


def test_only_the_days_asked_for_are_read(spark, scratch):
    old, new = T(2023, 1, 1), T(2024, 1, 20)
    orders = _orders(spark, [(1, "a", "3", old), (1, "b", "3", new), (2, "c", "3", None)])
    write_by_day(orders, f"{scratch}/o")
    assert rows(read_by_day(spark, f"{scratch}/o").drop("order_day", "order_month")) == rows(orders)
    for path in glob.glob(f"{scratch}/o/order_month=2023-01-01/*.parquet"):
        with open(path, "w") as f:
            f.write("made-up text: a job that opens this file fails")
    landed = read_by_day(spark, f"{scratch}/o")
    assert usage.recent_orders(landed, AS_OF).count() == 1
    assert rows(usage.usage_tiers(landed, AS_OF, "T")) == rows(usage.usage_tiers(orders, AS_OF, "T"))
    day = counter.limousine_orders_between(landed, new.date(), new.date())
    assert day.count() == 1
    # Days, unlike order times, are compared with the statistics of a Parquet file.
    assert "LessThanOrEqual(order_day,2024-01-20)" in plan_text(day)
