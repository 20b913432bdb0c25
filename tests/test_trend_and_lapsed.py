"""Month-end usage report and lapsed tags, on orders written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from aerotag.operators import lapsed, trend, upsert
from aerotag.sources import schemas
from helpers import rows


@pytest.fixture
def orders(spark):
    def make(*placed):
        """Orders given as (user, type, day)."""
        made = [(i, f"n{i}", u, t, dt.datetime.fromisoformat(f"{d} 23:59:59") if d else None, 1.0, 1, None) for i, (u, t, d) in enumerate(placed)]
        return spark.createDataFrame(made, schemas.ORDERS)

    return make


def test_orders_count_on_every_report_date_in_reach(orders):
    """With 31 days: an order of 31 January reaches no later month's end but 28 February's."""
    table = orders((1, "3", "2025-01-31"), (1, "3", "2025-01-31"), (1, "3", "2025-02-01"), (2, "3", "2025-02-28"), (2, "3 ", "2025-02-28"), (None, "3", "2025-02-28"))
    got = rows(trend.usage_tier_trend(table, "2025-04-29", days=31))
    day = dt.date
    assert got == sorted([
        (day(2025, 1, 31), "礼宾车一般使用率", 1),
        (day(2025, 2, 28), "礼宾车一般使用率", 1),  # user 2; user 1 has three
        (day(2025, 2, 28), "礼宾车高使用率", 1),
        (day(2025, 3, 31), "礼宾车一般使用率", 1),  # user 2: 31 days after the order
    ], key=repr)


def test_months_without_new_orders_are_reported(orders):
    table = orders((1, "7", "2024-11-30"), (1, "7", "2100-01-01"), (1, "7", None))
    got = trend.usage_tier_trend(table, "2025-03-31", days=90).orderBy("report_date").collect()
    assert [(str(r.report_date), r.label, r.users) for r in got] == [(d, "CIP一般使用率", 1) for d in ("2024-11-30", "2024-12-31", "2025-01-31", "2025-02-28")]
    assert trend.usage_tier_trend(table, "2025-03-31", days=0).count() == 1
    assert trend.usage_tier_trend(orders(), "2025-03-31").count() == 0


def test_lapsed_tags_are_corrected_once(spark, orders):
    stored = spark.createDataFrame([
        ("1*", None, "礼宾车高使用率", None, "代客泊车一般使用率", None, None, None, None),
        ("2*", "2", "从不使用礼宾车", None, None, None, None, ["大白金"], None),
        ("3*", "3", None, None, None, None, "CIP一般使用率", None, "x"),
    ], schemas.USER_PROFILE)
    table = orders((1, "3", "2025-03-01"), (3, "7 ", "2025-03-01"), (3, "7", "2024-01-01"))
    found = lapsed.lapsed_usage_tiers(stored, table, "2025-03-20", "now")
    assert rows(found) == [("1*", "1", None, None, "从不使用代客泊车", None, None, "now"), ("3*", "3", None, None, None, None, "从不使用CIP", "now")]
    after = upsert.upsert_user_profiles(stored, upsert.as_patches(found))
    assert lapsed.lapsed_usage_tiers(after, table, "2025-03-20", "now").count() == 0
