"""Card tier rules on hand-built rows, with expectations written out literally."""

from __future__ import annotations

import pytest

from aerotag.operators import cards
from aerotag.sources import schemas
from helpers import plan_text, rows

MAJOR = "大白金"
FALLBACK = "非VIP及其他"

# (agentname, guestclassname, code, balancetype) -> expected tier
TIER_CASES = [
    ("平安VIP", "黑钻", "55000011", 1, "黑钻级"),
    ("平安VIP", None, "55000011", 1, FALLBACK),
    ("中国平安VIP俱乐部", "铂金", "55000011", 1, "铂金级"),
    ("中国平安VIP俱乐部", "黄金", "55000011", 1, "黄金级"),
    ("中国平安VIP俱乐部", "钻石", "55000011", 1, "钻石级"),
    ("中国平安VIP俱乐部", "非VIP", "55000011", 1, FALLBACK),
    ("中国平安VIP俱乐部", "钻石 ", "55000011", 1, FALLBACK),
    ("广发银行信用卡中心", None, "55000011", 1, MAJOR),
    ("广发银行信用卡中心", None, "89081021", 1, "无限卡"),
    ("广发银行信用卡中心", "臻尚白金卡", "55000011", 1, "小白金"),
    ("广发银行信用卡中心", "臻尚白金卡", "89081021", 1, FALLBACK),
    ("广发银行信用卡中心", None, "890", 1, MAJOR),
    ("信用卡中心2012", None, "55000011", 0, MAJOR),
    ("信用卡中心2012", None, "55000011", 2, "无限卡"),
    ("信用卡中心2012", None, "55000011", 1, FALLBACK),
    ("中信银行信用卡中心", "铂金", "55000011", 2, "无限卡"),
    ("中国银行 ", None, "55000011", 1, FALLBACK),
    ("平安vip", "黑钻", "55000011", 1, FALLBACK),
    ("交通银行太平洋白金信用卡-新增会籍(交行呼转开卡)", None, "55000011", 1, FALLBACK),
    ("长城美运卡", None, "55000011", 5, "顶级卡"),
    ("阳光存贷合一尊尚卡", None, "55000011", 1, "钻石卡"),
    ("致尚卡", "铂金", "55000011", 1, "钻石卡"),
    ("unlisted", "铂金", "55000011", 1, FALLBACK),
]

# The 22 programmes whose cards are all major platinum.
MAJOR_NAMES = [
    "上海农商银行", "中国光大银行信用卡中心", "中国银行", "交通银行太平洋白金信用卡",
    "交通银行太平洋白金信用卡-新增会籍", "交行原供应商转换会籍", "交行线上对接无限制点卡", "交行线上对接点卡",
    "交通银行太平洋白金信用卡-新增会籍（交行呼转开卡）", "世界白金鑫卡", "上海农商行白金商务卡", "光大白金卡",
    "光大二期客户", "光大一期换卡", "光大银行", "三年白金卡", "五年5点卡", "五年8点卡", "五年白金卡",
    "阳光存贷合一白金卡", "光大白金卡（电子）", "中银白金卡",
]


def _tables(spark, holdings):
    """One user per holding, one card and one issuer per holding."""
    issuers, card_rows, bindings = [], [], []
    for i, (name, cls, code, balance) in enumerate(holdings):
        issuers.append((100 + i, name, cls))
        card_rows.append((1000 + i, 100 + i, code, balance, None))
        bindings.append((i, 7 + i, code, None))
    return (
        spark.createDataFrame(bindings, schemas.BINDINGS),
        spark.createDataFrame(card_rows, schemas.CARDS),
        spark.createDataFrame(issuers, schemas.ISSUERS),
    )


def test_tier_rules(spark):
    cases = TIER_CASES + [(n, None, "55000011", 1, MAJOR) for n in MAJOR_NAMES]
    holdings = [c[:4] for c in cases]
    # Codes must be unique per card here so each binding meets exactly its card.
    holdings = [(n, cls, f"{code}{i:04d}" if len(code) >= 7 else code + str(i), b) for i, (n, cls, code, b) in enumerate(holdings)]
    b, c, i = _tables(spark, holdings)
    got = {r.user_id: r.tier for r in cards.card_tier_rows(b, c, i).collect()}
    for idx, case in enumerate(cases):
        assert got[7 + idx] == case[4], case


def test_dropped_rows(spark):
    b = spark.createDataFrame([(1, 1, "A1", None), (2, 2, "A2", None), (3, None, "A1", None)], schemas.BINDINGS)
    c = spark.createDataFrame([(10, 5, "A1", None, None), (11, None, "A2", 1, None)], schemas.CARDS)
    i = spark.createDataFrame([(5, "长城美运卡", None), (6, None, "黑钻")], schemas.ISSUERS)
    # Card A1 has no balance type and card A2 no issuer: nothing is classified.
    assert cards.card_tier_rows(b, c, i).count() == 0


def test_user_with_two_cards_in_both_lists(spark):
    b = spark.createDataFrame([(1, 7, "5500001111", None), (2, 7, "5500001112", None)], schemas.BINDINGS)
    c = spark.createDataFrame(
        [(10, 5, "5500001111", 1, None), (11, 5, "5500001112", 1, None), (12, 9, "5500001113", 1, None)], schemas.CARDS
    )
    i = spark.createDataFrame([(5, "中国银行", None)], schemas.ISSUERS)
    assert rows(cards.card_tiers(b, c, i, "T")) == [("7*", "7", ("大白金",), "T")]
    assert rows(cards.card_tier_list(b, c, i)) == [("7", "7", ("大白金", "大白金", FALLBACK, FALLBACK))]


def test_card_without_issuer_gets_only_the_fallback_in_the_older_list(spark):
    b = spark.createDataFrame([(1, 8, "5500001113", None)], schemas.BINDINGS)
    c = spark.createDataFrame([(12, 9, "5500001113", 1, None)], schemas.CARDS)
    i = spark.createDataFrame([(5, "中国银行", None)], schemas.ISSUERS)
    assert rows(cards.card_tiers(b, c, i, "T")) == []
    assert rows(cards.card_tier_list(b, c, i)) == [("8", "8", (FALLBACK,))]


def test_repeated_bindings_and_issuers_do_not_change_tiers(spark):
    b = spark.createDataFrame([(1, 7, "C", None), (2, 7, "C", None)], schemas.BINDINGS)
    c = spark.createDataFrame([(10, 5, "C", 0, None)], schemas.CARDS)
    i = spark.createDataFrame([(5, "信用卡中心2012", None), (5, "信用卡中心2012", "x")], schemas.ISSUERS)
    assert cards.card_tier_rows(b, c, i).count() == 4
    assert rows(cards.card_tiers(b, c, i, None)) == [("7*", "7", ("大白金",), None)]
    # The older list keeps repeats: 2 bindings x (1 fallback + 2 issuer rows).
    assert rows(cards.card_tier_list(b, c, i)) == [("7", "7", ("大白金",) * 4 + (FALLBACK,) * 2)]


@pytest.mark.parametrize(
    "card_filter,expected",
    [(cards.without_band_split_card, 1), (cards.all_cards, 2), (cards.low_card_ids, 0)],
)
def test_card_id_variants(spark, card_filter, expected):
    b = spark.createDataFrame([(1, 7, "C", None), (2, 8, "D", None)], schemas.BINDINGS)
    c = spark.createDataFrame([(300_000_000, 5, "C", 0, None), (300_000_001, 5, "D", 0, None)], schemas.CARDS)
    i = spark.createDataFrame([(5, "中国银行", None)], schemas.ISSUERS)
    assert cards.card_tiers(b, c, i, None, card_filter()).count() == expected


def test_issuer_join_is_broadcast_and_codegen_only(spark):
    b = spark.createDataFrame([(1, 7, "C", None)], schemas.BINDINGS)
    c = spark.createDataFrame([(10, 5, "C", 0, None)], schemas.CARDS)
    i = spark.createDataFrame([(5, "中国银行", None)], schemas.ISSUERS)
    plan = plan_text(cards.card_tiers(b, c, i, None))
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_distinct_tiers_per_user_match_array_lengths(spark):
    import os

    from pyspark.sql import functions as F

    from aerotag.sources.tables import TableFolder

    t = TableFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    per_user = cards.distinct_user_tiers(t.bindings(), t.cards(), t.issuers()).groupBy("user_id").count()
    lengths = cards.card_tiers(t.bindings(), t.cards(), t.issuers(), None).select(
        F.col("longTengId").cast("bigint").alias("user_id"), F.size("cardType").alias("count")
    )
    assert rows(per_user) == rows(lengths)
