"""Hot keys: one card code bound by a third of all bindings, one user with a third of all orders."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from aerotag.operators import cards, usage
from aerotag.sources import schemas
from helpers import rows

HOT_CODE = "8908102000000001"


def _skewed_cards(spark, n_users=600):
    # Every third user is bound to the hot code; the others to a code of their own.
    bindings = [(u, u, HOT_CODE if u % 3 == 0 else f"550000100000{u:04d}", None) for u in range(n_users)]
    card_rows = [(1, 5, HOT_CODE, 2, None)] + [(100 + u, 5 + u % 2, f"550000100000{u:04d}", u % 3, None) for u in range(n_users)]
    issuers = [(5, "信用卡中心2012", None), (6, "广发银行信用卡中心", "臻尚白金卡")]
    return (
        spark.createDataFrame(bindings, schemas.BINDINGS),
        spark.createDataFrame(card_rows, schemas.CARDS),
        spark.createDataFrame(issuers, schemas.ISSUERS),
    )


def test_hot_card_code_gives_exact_tiers(spark):
    b, c, i = _skewed_cards(spark)
    expected = defaultdict(set)
    for user, _, code, _ in b.collect():
        if code == HOT_CODE:
            expected[user].add("无限卡")  # issuer 5, balance type 2
        else:
            u = int(code[-4:])
            if u % 2 == 0:
                expected[user].add({0: "大白金", 2: "无限卡"}.get(u % 3, "非VIP及其他"))
            else:
                expected[user].add("小白金")  # special class, no prefix
    got = {r.longTengId: tuple(r.cardType) for r in cards.card_tiers(b, c, i, None).collect()}
    assert got == {str(u): tuple(sorted(t)) for u, t in expected.items()}


def test_hot_join_key_is_split_by_adaptive_execution(spark):
    b, c, i = _skewed_cards(spark, n_users=3000)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    saved = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = cards.card_tier_rows(b, c, i)
        assert len(df.collect()) == 3000
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "skew=true" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_user_gives_exact_usage_counts(spark):
    day = dt.datetime(2024, 1, 20)
    specs = [(7 if n % 3 == 0 else n, f"o{n}", ["3", "10", "7", "99"][n % 4], day) for n in range(3000)]
    orders = spark.createDataFrame([(k, no, u, t, ts, 1.0, 1, None) for k, (u, no, t, ts) in enumerate(specs)], schemas.ORDERS)
    expected = Counter((u, t) for u, _, t, _ in specs)
    got = {(r.user_id, r.order_type): r["count"] for r in usage.usage_counts(orders, dt.date(2024, 1, 25)).collect()}
    assert got == dict(expected)
    pivot = {r.user_id: r for r in usage.usage_count_pivot(orders, dt.date(2024, 1, 25)).collect()}
    assert pivot[7].limousine == expected[(7, "3")] and pivot[7].cip == expected[(7, "7")]
    assert rows(usage.usage_tiers(orders, dt.date(2024, 1, 25), "T").where("id = '7*'"))[0][2] == "礼宾车高使用率"
