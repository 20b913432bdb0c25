"""Billing of issuers, on orders, bindings and cards written by hand."""

from __future__ import annotations

import datetime as dt

from aerotag.operators import billing
from aerotag.sources import schemas
from helpers import rows

at = dt.datetime.fromisoformat


def order(id, user, time, amount=10.0):
    return id, f"n{id}", user, "3", at(time) if time else None, amount, 1, None


def test_orders_are_charged_to_the_latest_binding_so_far(spark):
    cards = spark.createDataFrame([
        (1, 100, "a", 0, None), (2, 200, "b", 0, None), (3, 201, "b", 0, None),  # b: the greater card id counts
        (4, -1, "c", 0, None), (5, 300, "d", None, None), (6, 400, "e", 0, None),
    ], "dragoncardid long, agentid long, dragoncode string, balancetype int, createtime timestamp_ntz")
    bindings = spark.createDataFrame([
        (1, 1, "a", at("2025-01-10 12:00:00")),
        (3, 1, "e", at("2025-02-01 00:00:00")), (2, 1, "b", at("2025-02-01 00:00:00")),  # equally late: id 3
        (4, 1, "b ", at("2025-02-02 00:00:00")), (5, 1, "c", at("2025-02-02 00:00:00")), (6, 1, "d", at("2025-02-02 00:00:00")),
        (7, 2, "b", at("2025-01-01 00:00:00")), (8, None, "a", at("2020-01-01 00:00:00")),
    ], "id long, user_id long, dragoncode string, createtime timestamp_ntz")
    orders = spark.createDataFrame([
        order(1, 1, "2025-01-10 11:59:59"),  # before any binding
        order(2, 1, "2025-01-10 12:00:00", 0.1), order(2, 1, "2025-01-10 12:00:00", 0.1),  # a copy
        order(3, 1, "2025-01-31 23:00:00", 0.2),  # by the binding of an earlier day
        order(4, 1, "2025-02-03 00:00:00", None),  # later bindings are to no valid card
        order(5, 2, "2025-02-03 00:00:00", -5.0), order(6, 2, "2025-02-04 00:00:00", float("nan")),
        order(7, None, "2025-02-03 00:00:00"), order(8, 1, None),
    ], schemas.ORDERS)
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert rows(billing.issuer_monthly_use(orders, bindings, cards)) == sorted([
        (january, -1, 1, 1, 10.0), (january, 100, 2, 1, 0.3), (february, 400, 1, 1, 0.0), (february, 201, 2, 1, -5.0),
    ], key=repr)
    assert billing.issuer_monthly_use(orders.limit(0), bindings, cards).count() == 0
    assert rows(billing.issuer_monthly_use(orders.where("user_id = 1"), bindings.limit(0), cards)) == sorted([
        (january, -1, 3, 1, 10.3), (february, -1, 1, 1, 0.0),
    ], key=repr)
