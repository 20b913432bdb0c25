"""The service store over several days, where documents of different users share an id."""

from __future__ import annotations

import datetime as dt

from aerotag.plans import profile_builds
from aerotag.sources import schemas
from helpers import rows


def test_documents_that_share_an_id_stay_apart_for_days(spark):
    """The tier list of user 111 and the spend of user 1 on product 11 both have the id 111."""
    stored = spark.createDataFrame([("9*", "9", None, None, 4, None)], schemas.SERVICE_PROFILE)
    bindings = spark.createDataFrame([(1, 111, "code", None)], schemas.BINDINGS)
    cards = spark.createDataFrame([(1, 5, "code", 0, None)], schemas.CARDS)
    issuers = spark.createDataFrame([(5, "长城美运卡", None)], schemas.ISSUERS)
    details = spark.createDataFrame([(1, "n1", "11", 1, None)], schemas.ORDER_DETAILS)
    days = [dt.datetime(2025, 3, d, 12) for d in (1, 2, 2)]
    orders = [(i, f"n{i}", 1, "3", day, 50.0 * i, 1, None) for i, day in enumerate(days, 1)]
    orders = spark.createDataFrame(orders, schemas.ORDERS)
    counters = {2: 1, 3: 3, 4: 3}
    for day, count in counters.items():
        stored = profile_builds.cip_profile_build(stored, bindings, cards, issuers, details, orders, f"2025-03-0{day}")
        assert rows(stored) == sorted([
            ("111", "1", "11", 50.0, None, None),
            ("111", "111", None, None, None, ("非VIP及其他", "顶级卡")),
            ("1*", "1", None, None, count, None),
            ("9*", "9", None, None, 4, None),
        ], key=repr)
        stored = spark.createDataFrame(stored.collect(), schemas.SERVICE_PROFILE)
