"""Card membership tier tags.

A user's tiers come from the cards bound to them: a binding names a card code,
the card names its issuer, and the issuer's programme name and member class,
with the card's code prefix and balance type, decide the tier (see
``aerotag.functions.tiers``).

Plan shape: the issuer table is a small dimension, so it is broadcast (after a
size check) and joined to the cards map-side; the tier is computed on the card
side before the one large join, bindings to cards on the card code, which
shuffles both sides by code. Per-user results are fixed-width flags or counts
per tier label that aggregate partially before their shuffle, so a user holding
very many cards never moves more than one row of ten values out of each task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotag.functions import keys, tiers
from aerotag.session import bounded_broadcast
from aerotag.sources.ranges import IdBand, TableSource
from aerotag.sources import schemas

# The canonical job reads cards as two id bands around this id, so this one card is never read.
BAND_SPLIT_CARD_ID = 300_000_000
# The older jobs only read cards with ids below this bound.
LOW_CARD_ID_LIMIT = 29_725_601
# The catch-all "no issuer" id.
NO_ISSUER = -1
# Parallel id-range reads of the card table from a database: ranges per band,
# and the configured upper id bound (ids run up to about three billion; ids past
# the bound are still read, by the last range).
BAND_READ_RANGES = 200
CARD_ID_BOUND = 2_978_724_611


def all_cards() -> None:
    """Card filter that keeps every card."""
    return None


def without_band_split_card() -> Column:
    """Card filter of the canonical job: every card except id 300,000,000."""
    return F.col("dragoncardid") != F.lit(BAND_SPLIT_CARD_ID)


def low_card_ids() -> Column:
    """Card filter of the older jobs: ids below 29,725,601."""
    return F.col("dragoncardid") < F.lit(LOW_CARD_ID_LIMIT)


def valid_bindings(bindings: DataFrame) -> DataFrame:
    """Bindings with both a user and a card code; codes kept exactly as stored."""
    return bindings.where(F.col("user_id").isNotNull() & F.col("dragoncode").isNotNull()).select(
        "id", "user_id", "dragoncode"
    )


def valid_cards(cards: DataFrame, card_filter: Column | None = None) -> DataFrame:
    """Cards with an issuer, a code and a balance type, whose issuer is not the catch-all."""
    cond = (
        F.col("agentid").isNotNull()
        & F.col("dragoncode").isNotNull()
        & F.col("balancetype").isNotNull()
        & (F.col("agentid") != F.lit(NO_ISSUER))
    )
    if card_filter is not None:
        cond = cond & card_filter
    return cards.where(cond)


def valid_issuers(issuers: DataFrame) -> DataFrame:
    """Issuers with an id and a name; repeated ids are kept as separate rows."""
    return issuers.where(F.col("agentid").isNotNull() & F.col("agentname").isNotNull()).select(
        "agentid", "agentname", "guestclassname"
    )


def _cards_with_issuers(cards: DataFrame, issuers: DataFrame, card_filter: Column | None) -> DataFrame:
    return valid_cards(cards, card_filter).join(bounded_broadcast(valid_issuers(issuers)), "agentid")


def card_holdings(bindings: DataFrame, cards: DataFrame, issuers: DataFrame, card_filter: Column | None = None) -> DataFrame:
    """One row per matching (binding, card, issuer) triple; the input of classification."""
    carded = _cards_with_issuers(cards, issuers, card_filter).select(
        "dragoncode", "dragoncardid", "agentname", "guestclassname", "balancetype"
    )
    return valid_bindings(bindings).join(carded, "dragoncode").select(
        "user_id", "dragoncode", "dragoncardid", "agentname", "guestclassname", "balancetype"
    )


def card_tier_rows(bindings: DataFrame, cards: DataFrame, issuers: DataFrame, card_filter: Column | None = None) -> DataFrame:
    """Each card holding classified into one tier: user_id, dragoncardid, tier."""
    tiered = _cards_with_issuers(cards, issuers, card_filter).select(
        "dragoncode", "dragoncardid", tiers.card_tier().alias("tier")
    )
    return valid_bindings(bindings).join(tiered, "dragoncode").select("user_id", "dragoncardid", "tier")


def distinct_user_tiers(bindings: DataFrame, cards: DataFrame, issuers: DataFrame, card_filter: Column | None = None) -> DataFrame:
    """Distinct (user_id, tier) pairs of the classified holdings."""
    return card_tier_rows(bindings, cards, issuers, card_filter).select("user_id", "tier").distinct()


def _tier_flags_per_user(bindings: DataFrame, cards: DataFrame, issuers: DataFrame, card_filter: Column | None) -> tuple[DataFrame, list[str]]:
    """(id, t0..t9): whether the user holds each tier label, labels in code point order."""
    labels = sorted(tiers.TIER_LABELS)  # code point order
    # The tier is projected once; the ten flags then only compare it.
    per_card = (
        _cards_with_issuers(cards, issuers, card_filter)
        .select("dragoncode", tiers.card_tier().alias("tier"))
        .select("dragoncode", *[(F.col("tier") == F.lit(lab)).alias(f"t{i}") for i, lab in enumerate(labels)])
    )
    # Grouped by the profile document id (one per user), so folding these rows
    # into the user profile store on id reuses this shuffle.
    per_user = (
        valid_bindings(bindings)
        .join(per_card, "dragoncode")
        .groupBy(keys.profile_id("user_id").alias("id"))
        .agg(*[F.bool_or(f"t{i}").alias(f"t{i}") for i in range(len(labels))])
    )
    return per_user, labels


def card_tiers(
    bindings: DataFrame,
    cards: DataFrame,
    issuers: DataFrame,
    updated_at: str | None,
    card_filter: Column | None = None,
) -> DataFrame:
    """The card tier tag: each user's distinct tiers, ascending, as a profile patch.

    Each classified card carries one flag per tier label; the flags are OR-ed
    per user in a fixed-width partial aggregation, so a user holding very many
    cards moves ten flags per task. The array is built from the flags in code
    point order.
    """
    per_user, labels = _tier_flags_per_user(bindings, cards, issuers, card_filter)
    card_type = F.array_compact(F.array(*[F.when(F.col(f"t{i}"), F.lit(lab)) for i, lab in enumerate(labels)]))
    return per_user.select("id", keys.profile_user().alias("longTengId"), card_type.alias("cardType"), F.lit(updated_at).cast("string").alias("updateTime"))


def card_fallback_labels(bindings: DataFrame, cards: DataFrame, card_filter: Column | None = None) -> DataFrame:
    """The older list's extra label: one fallback row per (binding, card) pair, issuers ignored."""
    carded = valid_cards(cards, card_filter).select("dragoncode", "dragoncardid")
    return valid_bindings(bindings).join(carded, "dragoncode").select(
        "user_id", "dragoncardid", F.lit(tiers.FALLBACK).alias("label")
    )


def card_tier_list(
    bindings: DataFrame,
    cards: DataFrame,
    issuers: DataFrame,
    card_filter: Column | None = None,
) -> DataFrame:
    """The older service-store tier list: every label with repeats, ascending.

    Each (binding, card) pair gives one fallback label plus the tier of each
    matching issuer row. Issuer rows of one id are gathered into a tiny
    broadcast list and exploded next to each card; every (card, issuer row)
    carries one count per label (its tier, plus the card's fallback on its first
    row). The counts are summed per user with fixed-width partial aggregation,
    and only the final projection expands them into the sorted array, so a user
    with very many cards moves ten numbers per task.
    """
    if card_filter is None:
        card_filter = low_card_ids()
    labels = sorted(tiers.TIER_LABELS)  # code point order
    usable = valid_issuers(issuers)
    issuer_lists = usable.groupBy("agentid").agg(
        F.collect_list(F.struct("agentname", "guestclassname")).alias("issuer_rows")
    )
    # One row per (card, issuer row); a card without issuer rows keeps one row
    # with no issuer. Position 0 (or no issuer) carries the card's fallback label.
    card_issuers = (
        valid_cards(cards, card_filter)
        .join(bounded_broadcast(issuer_lists, proof=usable), "agentid", "left")
        .select("dragoncode", "balancetype", F.posexplode_outer("issuer_rows").alias("pos", "issuer"))
    )
    tier = F.when(
        F.col("issuer").isNotNull(),
        tiers.card_tier(F.col("issuer.agentname"), F.col("issuer.guestclassname"), F.col("dragoncode"), F.col("balancetype")),
    )
    fallback = (F.coalesce(F.col("pos"), F.lit(0)) == 0).cast("int")
    # The tier is projected once; the ten counts then only compare it.
    per_row = card_issuers.select("dragoncode", tier.alias("tier"), fallback.alias("fallback")).select(
        "dragoncode",
        *[
            (
                F.coalesce((F.col("tier") == F.lit(lab)).cast("int"), F.lit(0))
                + (F.col("fallback") if lab == tiers.FALLBACK else F.lit(0))
            ).alias(f"n{i}")
            for i, lab in enumerate(labels)
        ],
    )
    pairs = valid_bindings(bindings).join(per_row, "dragoncode")
    # Summed per document id (the user id as text), so merging into the service
    # store on id reuses this shuffle.
    counts = pairs.groupBy(keys.user_text("user_id").alias("id")).agg(
        *[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(labels))]
    )
    card_type = F.flatten(F.array(*[F.array_repeat(F.lit(lab), F.col(f"n{i}").cast("int")) for i, lab in enumerate(labels)]))
    return counts.select("id", F.col("id").alias("userId"), card_type.alias("cardType"))


def unmatched_bindings(bindings: DataFrame, cards: DataFrame) -> DataFrame:
    """Usable bindings whose card code matches no card at all (typos, stray spaces).

    A left anti join on the exact code: both sides shuffle once by code and no
    binding is ever multiplied.
    """
    codes = cards.where(F.col("dragoncode").isNotNull()).select("dragoncode")
    return valid_bindings(bindings).join(codes, "dragoncode", "left_anti").select("id", "user_id", "dragoncode")


def tier_user_counts(bindings: DataFrame, cards: DataFrame, issuers: DataFrame, card_filter: Column | None = None) -> DataFrame:
    """Number of users holding each tier: tier, users (tiers nobody holds are left out).

    The per-user tier flags of the card tier tag are summed over all users: the
    partial sums combine into one row of ten counts, which is unpivoted, so the
    only full shuffle is the per-user one.
    """
    per_user, labels = _tier_flags_per_user(bindings, cards, issuers, card_filter)
    totals = per_user.agg(*[F.sum(F.col(f"t{i}").cast("long")).alias(f"n{i}") for i in range(len(labels))])
    pairs = F.array(*[F.struct(F.lit(lab).alias("tier"), F.col(f"n{i}").alias("users")) for i, lab in enumerate(labels)])
    return totals.select(F.inline(pairs)).where(F.col("users") > 0)


VALID_CARDS_QUERY = """
SELECT agentid, dragoncode AS dragon_code_2, createtime, balancetype
FROM {view}
WHERE agentid != -1
  AND agentid IS NOT NULL AND dragoncode IS NOT NULL
  AND createtime IS NOT NULL AND balancetype IS NOT NULL
"""


def valid_cards_sql(spark: SparkSession, cards: DataFrame) -> DataFrame:
    """Cards with a real issuer and no missing field, listed by SQL over a temporary view.

    The view gets a name of its own, so no view of the caller's is replaced; it
    is dropped once the statement is analysed (the result keeps its plan).
    """
    view = f"cards_{uuid.uuid4().hex}"
    cards.createOrReplaceTempView(view)
    try:
        return spark.sql(VALID_CARDS_QUERY.format(view=view))
    finally:
        spark.catalog.dropTempView(view)


def card_band_union(spark: SparkSession, source: TableSource, split: int = BAND_SPLIT_CARD_ID) -> DataFrame:
    """Read the cards as two id bands split at ``split`` and append them.

    The card with id exactly ``split`` is in neither band. Each band is read in
    parallel id ranges (JDBC) or as a pushed-down filter over a split file scan.
    """
    low = source.read(
        spark, schemas.CARDS, "tbldragoncard", band=IdBand("dragoncardid", below=split),
        column="dragoncardid", lower=1, upper=split, num_partitions=BAND_READ_RANGES,
    )
    high = source.read(
        spark, schemas.CARDS, "tbldragoncard", band=IdBand("dragoncardid", above=split),
        column="dragoncardid", lower=split, upper=CARD_ID_BOUND, num_partitions=BAND_READ_RANGES,
    )
    cols = ["dragoncardid", "agentid", "dragoncode", "balancetype"]
    return valid_cards(low).select(cols).unionByName(valid_cards(high).select(cols))


# The card jobs as DuckDB SQL, written out by hand from the rules.
CARD_HOLDINGS_SQL = """
SELECT b.user_id, b.dragoncode, c.dragoncardid, a.agentname, a.guestclassname, c.balancetype
FROM tb_bindrecord b
JOIN tbldragoncard c ON b.dragoncode = c.dragoncode
JOIN tblagentinfo a ON c.agentid = a.agentid
WHERE b.user_id IS NOT NULL AND b.dragoncode IS NOT NULL
  AND c.agentid IS NOT NULL AND c.dragoncode IS NOT NULL AND c.balancetype IS NOT NULL AND c.agentid <> -1
  AND a.agentname IS NOT NULL
"""

CARD_TIER_CASE_SQL = """
CASE
  WHEN agentname IN ('中国平安VIP俱乐部', '平安VIP') THEN
    CASE coalesce(guestclassname, '无')
      WHEN '铂金' THEN '铂金级' WHEN '黑钻' THEN '黑钻级' WHEN '黄金' THEN '黄金级' WHEN '钻石' THEN '钻石级'
      ELSE '非VIP及其他' END
  WHEN agentname = '广发银行信用卡中心' THEN
    CASE WHEN coalesce(guestclassname, '无') <> '臻尚白金卡'
         THEN CASE WHEN starts_with(dragoncode, '8908102') THEN '无限卡' ELSE '大白金' END
         ELSE CASE WHEN starts_with(dragoncode, '8908102') THEN '非VIP及其他' ELSE '小白金' END END
  WHEN agentname IN ('中信银行信用卡中心', '信用卡中心2012') THEN
    CASE balancetype WHEN 0 THEN '大白金' WHEN 2 THEN '无限卡' ELSE '非VIP及其他' END
  WHEN agentname IN ('上海农商银行', '中国光大银行信用卡中心', '中国银行', '交通银行太平洋白金信用卡',
                     '交通银行太平洋白金信用卡-新增会籍', '交行原供应商转换会籍', '交行线上对接无限制点卡',
                     '交行线上对接点卡', '交通银行太平洋白金信用卡-新增会籍（交行呼转开卡）', '世界白金鑫卡',
                     '上海农商行白金商务卡', '光大白金卡', '光大二期客户', '光大一期换卡', '光大银行', '三年白金卡',
                     '五年5点卡', '五年8点卡', '五年白金卡', '阳光存贷合一白金卡', '光大白金卡（电子）', '中银白金卡')
    THEN '大白金'
  WHEN agentname = '长城美运卡' THEN '顶级卡'
  WHEN agentname IN ('阳光存贷合一尊尚卡', '致尚卡') THEN '钻石卡'
  ELSE '非VIP及其他'
END
"""

CARD_TIER_ROWS_SQL = f"""
SELECT user_id, dragoncardid, {CARD_TIER_CASE_SQL} AS tier
FROM ({CARD_HOLDINGS_SQL}) holdings
"""

DISTINCT_USER_TIERS_SQL = f"SELECT DISTINCT user_id, tier FROM ({CARD_TIER_ROWS_SQL}) r"


def _card_tiers_sql(where: str, update_time: str) -> str:
    return f"""
SELECT CAST(user_id AS VARCHAR) || '*' AS id, CAST(user_id AS VARCHAR) AS longTengId,
       list_sort(list(DISTINCT tier)) AS cardType, {update_time} AS updateTime
FROM ({CARD_TIER_ROWS_SQL}) r
WHERE {where}
GROUP BY user_id
"""


CARD_TIERS_SQL = _card_tiers_sql("dragoncardid <> 300000000", "'{updated_at}'")
CARD_TIERS_ALL_CARDS_SQL = _card_tiers_sql("TRUE", "'{updated_at}'")
CARD_TIERS_LOW_CARD_IDS_SQL = _card_tiers_sql("dragoncardid < 29725601", "CAST(NULL AS VARCHAR)")

CARD_FALLBACK_LABELS_SQL = """
SELECT b.user_id, c.dragoncardid, '非VIP及其他' AS label
FROM tb_bindrecord b JOIN tbldragoncard c ON b.dragoncode = c.dragoncode
WHERE b.user_id IS NOT NULL AND b.dragoncode IS NOT NULL
  AND c.dragoncardid < 29725601 AND c.agentid IS NOT NULL AND c.dragoncode IS NOT NULL
  AND c.balancetype IS NOT NULL AND c.agentid <> -1
"""

CARD_TIER_LIST_SQL = f"""
WITH labels AS (
  SELECT user_id, label FROM ({CARD_FALLBACK_LABELS_SQL}) f
  UNION ALL
  SELECT user_id, tier FROM ({CARD_TIER_ROWS_SQL}) r WHERE dragoncardid < 29725601
)
SELECT CAST(user_id AS VARCHAR) AS id, CAST(user_id AS VARCHAR) AS userId, list_sort(list(label)) AS cardType
FROM labels GROUP BY user_id
"""

VALID_CARDS_SQL = """
SELECT agentid, dragoncode AS dragon_code_2, createtime, balancetype FROM tbldragoncard
WHERE agentid <> -1 AND agentid IS NOT NULL AND dragoncode IS NOT NULL
  AND createtime IS NOT NULL AND balancetype IS NOT NULL
"""

CARD_BAND_UNION_SQL = """
SELECT dragoncardid, agentid, dragoncode, balancetype FROM tbldragoncard
WHERE (dragoncardid < 300000000 OR dragoncardid > 300000000)
  AND agentid IS NOT NULL AND dragoncode IS NOT NULL AND balancetype IS NOT NULL AND agentid <> -1
"""

VALID_BINDINGS_SQL = """
SELECT id, user_id, dragoncode FROM tb_bindrecord WHERE user_id IS NOT NULL AND dragoncode IS NOT NULL
"""

VALID_ISSUERS_SQL = """
SELECT agentid, agentname, guestclassname FROM tblagentinfo WHERE agentid IS NOT NULL AND agentname IS NOT NULL
"""

UNMATCHED_BINDINGS_SQL = """
SELECT id, user_id, dragoncode FROM tb_bindrecord b
WHERE user_id IS NOT NULL AND dragoncode IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tbldragoncard c WHERE c.dragoncode = b.dragoncode)
"""

TIER_USER_COUNTS_SQL = f"""
SELECT tier, count(DISTINCT user_id) AS users FROM ({CARD_TIER_ROWS_SQL}) r
WHERE dragoncardid <> 300000000 GROUP BY tier
"""
