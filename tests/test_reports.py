"""Reports and quarantine tables, on cards, bindings and orders written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from aerotag.operators import cards, quarantine
from aerotag.sources import schemas
from helpers import rows

DAY = dt.datetime(2025, 1, 1)


@pytest.fixture
def tables(spark):
    card_rows = [
        (1, 7, "a", 0, DAY), (2, 7, "b", 2, None), (3, -1, "c", 0, DAY), (4, None, "d", 0, DAY),
        (5, 7, None, 0, DAY), (6, 8, "e", None, DAY), (30_000_000, 8, "f", 0, DAY),
    ]
    issuers = [(7, "中信银行信用卡中心", None), (8, "长城美运卡", "x"), (9, None, "x"), (None, "y", "x"), (7, "长城美运卡", None)]
    bindings = [(1, 10, "a", DAY), (2, 10, "b", DAY), (3, 11, "f", DAY), (4, 11, "a ", DAY), (5, None, "a", DAY), (6, 12, None, DAY), (7, 12, "c", DAY), (8, 12, "a", DAY)]
    return (
        spark.createDataFrame(bindings, schemas.BINDINGS),
        spark.createDataFrame(card_rows, schemas.CARDS),
        spark.createDataFrame(issuers, schemas.ISSUERS),
    )


def test_listings(spark, tables):
    bindings, card_table, issuers = tables
    assert rows(cards.valid_issuers(issuers)) == sorted([(7, "中信银行信用卡中心", None), (8, "长城美运卡", "x"), (7, "长城美运卡", None)], key=repr)
    assert rows(cards.valid_cards_sql(spark, card_table)) == sorted([(7, "a", DAY, 0), (8, "f", DAY, 0)], key=repr)
    assert rows(cards.unmatched_bindings(bindings, card_table)) == [(4, 11, "a ")]
    fallback = cards.card_fallback_labels(bindings, card_table, cards.low_card_ids())
    assert rows(fallback.select("user_id", "dragoncardid")) == [(10, 1), (10, 2), (12, 1)]
    assert {r.label for r in fallback.collect()} == {"非VIP及其他"}


def test_users_are_counted_once_for_each_tier(tables):
    """Issuer 7 has two names, so its cards have two tiers."""
    assert rows(cards.tier_user_counts(*tables)) == sorted([("大白金", 2), ("无限卡", 1), ("顶级卡", 3)], key=repr)


def test_quarantine_holds_what_the_tags_drop(spark, tables):
    """With a flag for each reason."""
    bindings, card_table, _ = tables
    assert rows(quarantine.rejected_bindings(bindings)) == [(5, True, False), (6, False, True)]
    assert rows(quarantine.rejected_cards(card_table)) == [
        (3, False, False, False, True), (4, True, False, False, False), (5, False, True, False, False), (6, False, False, True, False),
    ]
    orders = [(1, "n1", 1, "3", DAY, 1.0, 1, None), (2, None, 1, "3", DAY, None, 1, None), (3, "n3", None, None, None, 1.0, 1, None)]
    orders = spark.createDataFrame(orders, schemas.ORDERS)
    assert rows(quarantine.rejected_orders(orders)) == [(2, ("order_no",)), (3, ("user_id", "order_type", "cdate"))]
    lines = spark.createDataFrame([(1, "n1", "11", 1, DAY), (2, "n3", "11", 1, DAY), (3, None, "11", 1, DAY), (4, "n1", None, 1, DAY)], schemas.ORDER_DETAILS)
    assert rows(quarantine.rejected_order_details(lines, orders)) == [(2, False, False, True), (3, True, False, False), (4, False, True, False)]
