"""Average spend and the daily limousine counter, including its laws."""

from __future__ import annotations

import datetime as dt

from aerotag.operators import counter, spend
from aerotag.plans.profile_builds import build_snapshot
from aerotag.sources import schemas
from aerotag.sources.snapshots import SnapshotStore
from helpers import rows

T = dt.datetime


def _orders(spark, specs):
    data = [(i, no, user, typ, ts, amt, 1, None) for i, (user, no, typ, ts, amt) in enumerate(specs)]
    return spark.createDataFrame(data, schemas.ORDERS)


def _details(spark, specs):
    return spark.createDataFrame([(i, no, code, 1, T(2024, 1, 1)) for i, (no, code) in enumerate(specs)], schemas.ORDER_DETAILS)


def test_each_line_counts_its_whole_order(spark):
    orders = _orders(spark, [(1, "A", "7", T(2024, 1, 1), 10.0), (1, "B", "7", T(2024, 1, 1), 40.0), (1, "C", "7", T(2024, 1, 1), None)])
    details = _details(spark, [("A", "0101"), ("A", "0101"), ("B", "0101"), ("C", "0101"), ("X", "0101")])
    assert rows(spend.average_order_amount(details, orders)) == [("10101", "1", "0101", 20.0)]


def test_colliding_ids_stay_separate(spark):
    orders = _orders(spark, [(1, "A", "7", T(2024, 1, 1), 10.0), (11, "B", "7", T(2024, 1, 1), 30.0)])
    details = _details(spark, [("A", "11"), ("B", "1"), ("B", "1 ")])
    got = rows(spend.average_order_amount(details, orders))
    expected = [("111", "1", "11", 10.0), ("111", "11", "1", 30.0), ("111 ", "11", "1 ", 30.0)]
    assert got == sorted(expected, key=repr)


def _store(spark, docs):
    return spark.createDataFrame(docs, schemas.SERVICE_PROFILE)


AS_OF = dt.date(2024, 1, 25)
YESTERDAY = T(2024, 1, 24, 9, 0)


def test_counter_cases(spark):
    orders = _orders(
        spark,
        [
            (1, "a", "3", YESTERDAY, 1.0),
            (1, "b", "3", YESTERDAY, 1.0),  # new user: 2
            (2, "c", "3", YESTERDAY, 1.0),
            (2, "d", "3", YESTERDAY, 1.0),  # stored counter null: 2
            (3, "e", "3", YESTERDAY, 1.0),
            (3, "f", "3", YESTERDAY, 1.0),  # stored 5: 7
            (4, "g", "3", T(2024, 1, 25, 1, 0), 1.0),  # today
            (4, "h", "3", T(2024, 1, 23, 23, 0), 1.0),  # two days ago
            (4, "i", "4", YESTERDAY, 1.0),  # other type
            (4, "j", "3 ", YESTERDAY, 1.0),  # not exactly '3'
        ],
    )
    store = _store(spark, [("2*", "2", None, None, None, ["x"]), ("3*", "3", None, None, 5, None), ("4*", "4", None, None, 5, None)])
    got = rows(counter.usage_counter(store, orders, AS_OF))
    assert got == [
        ("1*", "1", None, None, 2, None),
        ("2*", "2", None, None, 2, ("x",)),
        ("3*", "3", None, None, 7, None),
        ("4*", "4", None, None, 5, None),
    ]


def test_backfill_equals_daily_runs(spark):
    days = [T(2024, 1, d, 12) for d in range(18, 26)]
    orders = _orders(spark, [(u, f"o{u}{i}", "3", ts, 1.0) for i, ts in enumerate(days) for u in (1, 2) if (i + u) % 3])
    store = _store(spark, [("1*", "1", None, None, 4, None)])
    start, end = dt.date(2024, 1, 20), dt.date(2024, 1, 24)
    stepwise = store
    day = start
    while day <= end:
        stepwise = counter.usage_counter(stepwise, orders, day)
        day += dt.timedelta(days=1)
    assert rows(counter.usage_counter_backfill(store, orders, start, end)) == rows(stepwise)
    assert rows(counter.usage_counter_backfill(store, orders, end, end)) == rows(counter.usage_counter(store, orders, end))


def test_rerunning_a_day_never_counts_twice(spark, scratch):
    orders = _orders(spark, [(1, "a", "3", YESTERDAY, 1.0)])
    initial = _store(spark, [("1*", "1", None, None, 7, None)])
    store = SnapshotStore(spark, f"{scratch}/cip", schemas.SERVICE_PROFILE)
    for _ in range(2):
        build_snapshot(store, initial, AS_OF, lambda base: counter.usage_counter(base, orders, AS_OF))
        assert rows(store.read(AS_OF)) == [("1*", "1", None, None, 8, None)]
    # The next day builds on the completed snapshot of the day before.
    build_snapshot(store, initial, AS_OF + dt.timedelta(days=1), lambda base: counter.usage_counter(base, orders, AS_OF))
    assert rows(store.read(AS_OF + dt.timedelta(days=1))) == [("1*", "1", None, None, 9, None)]
    assert store.completed() == [AS_OF, AS_OF + dt.timedelta(days=1)]


def test_day_by_day_backfill_resumes_and_matches_one_pass(spark, scratch):
    from aerotag.plans.profile_builds import run_counter_days, run_counter_range

    days = [T(2024, 1, d, 12) for d in range(18, 26)]
    orders = _orders(spark, [(u, f"o{u}{i}", "3", ts, 1.0) for i, ts in enumerate(days) for u in (1, 2) if (i + u) % 3])
    initial = _store(spark, [("1*", "1", None, None, 4, None)])
    start, end = dt.date(2024, 1, 20), dt.date(2024, 1, 24)
    daily_store = SnapshotStore(spark, f"{scratch}/daily", schemas.SERVICE_PROFILE)
    # A first run stops after two days; the restart does the remaining three.
    assert run_counter_days(daily_store, initial, orders, start, start + dt.timedelta(days=1)) == [start, start + dt.timedelta(days=1)]
    assert len(run_counter_days(daily_store, initial, orders, start, end)) == 3
    assert run_counter_days(daily_store, initial, orders, start, end) == []
    range_store = SnapshotStore(spark, f"{scratch}/range", schemas.SERVICE_PROFILE)
    run_counter_range(range_store, initial, orders, start, end)
    assert rows(daily_store.read(end)) == rows(range_store.read(end))
