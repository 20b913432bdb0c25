"""Refreshing the two profile stores from the day's tag jobs.

User profiles (``dmp_user``) receive the card tiers and then the usage tiers as
patches: each field takes the latest non-null value, else keeps the stored one.

Service documents (``cip_user``) receive, in order, the older card tier lists
(matched by id), the per-product average spend (matched by user and product) and
the daily limousine counter (by id). Documents of a product take part in the second
step alone: user 1's spend on product 11 has the id of user 111's tier list, and the
two stay apart.

Each transform returns the new store as a DataFrame; ``build_snapshot`` writes it
as the snapshot of the run date, built from the snapshot before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

import datetime as dt

from aerotag.functions.dates import DateLike, as_date
from aerotag.operators import cards, counter, spend, upsert, usage
from aerotag.sources import schemas
from aerotag.sources.snapshots import SnapshotStore

SERVICE_COLUMNS = [f.name for f in schemas.SERVICE_PROFILE.fields]
USER_COLUMNS = [f.name for f in schemas.USER_PROFILE.fields]


def user_profile_patches(
    bindings: DataFrame,
    card_table: DataFrame,
    issuers: DataFrame,
    orders: DataFrame,
    as_of: DateLike,
    updated_at: str,
    pending: DataFrame | None = None,
) -> DataFrame:
    """The day's user profile patches: pending patches (if any), then card tiers, then usage tiers."""
    card_tags = cards.card_tiers(bindings, card_table, issuers, updated_at, cards.without_band_split_card())
    usage_tags = usage.usage_tiers(orders, as_of, updated_at)
    frames = ([pending] if pending is not None else []) + [card_tags, usage_tags]
    return upsert.as_patches(*frames)


def upsert_user_tags(stored: DataFrame, *tag_frames: DataFrame) -> DataFrame:
    """Upsert tag outputs (card tiers, usage tiers, in order) into user profiles by id.

    Non-null fields overwrite, arrays are replaced whole, null fields (such as a
    null updateTime) leave the stored value, new ids are inserted.
    """
    return upsert.upsert_user_profiles(stored, upsert.as_patches(*tag_frames)).select(USER_COLUMNS)


def dmp_user_profile_build(
    stored: DataFrame,
    bindings: DataFrame,
    card_table: DataFrame,
    issuers: DataFrame,
    orders: DataFrame,
    as_of: DateLike,
    updated_at: str,
    pending: DataFrame | None = None,
) -> DataFrame:
    """The user profile store after the day's card and usage tags.

    ``pending`` patches (with their own ``patch_seq``), if given, come before
    the day's tags; all are folded in one pass and merged with one join.
    """
    patches = user_profile_patches(bindings, card_table, issuers, orders, as_of, updated_at, pending)
    return upsert.upsert_user_profiles(stored, patches).select(USER_COLUMNS)


def upsert_card_tier_lists(stored: DataFrame, tier_lists: DataFrame) -> DataFrame:
    """Upsert tier lists into service documents without a product, by id: userId and cardType set, or inserted."""
    patch = tier_lists.select("id", "userId", "cardType")
    merged = upsert.merge_patch(stored, patch, "id", counter.SERVICE_FIELDS, unless="restaurantCode")
    return merged.select(SERVICE_COLUMNS)


def upsert_average_spend(stored: DataFrame, averages: DataFrame) -> DataFrame:
    """Upsert average spend rows into service documents by (userId, restaurantCode).

    Matching documents get the row's id and averageOrderAmount; others are
    inserted, so two groups sharing an id stay two documents.
    """
    # Documents without a product code never match (a NULL key joins nothing)
    # and pass through the full outer join unchanged. Splitting them off first
    # would make Spark recompute the tier-list merge once per branch.
    patch = averages.select("userId", "restaurantCode", "id", "averageOrderAmount")
    fields = ["id", "averageOrderAmount", "limousineUsageNum", "cardType"]
    merged = upsert.merge_patch(stored, patch, ["userId", "restaurantCode"], fields)
    return merged.select(SERVICE_COLUMNS)


def cip_profile_build(
    stored: DataFrame,
    bindings: DataFrame,
    card_table: DataFrame,
    issuers: DataFrame,
    details: DataFrame,
    orders: DataFrame,
    as_of: DateLike,
    since: DateLike | None = None,
) -> DataFrame:
    """The service store after the day's tier lists, average spend and limousine counter.

    ``since``: the first run date whose orders the stored counters lack (default ``as_of``).
    """
    tier_lists = cards.card_tier_list(bindings, card_table, issuers, cards.low_card_ids())
    step1 = upsert_card_tier_lists(stored, tier_lists)
    step2 = upsert_average_spend(step1, spend.average_order_amount(details, orders))
    return counter.usage_counter_backfill(step2, orders, since or as_of, as_of).select(SERVICE_COLUMNS)


def build_snapshot(store: SnapshotStore, initial: DataFrame, as_of: DateLike, build) -> str:
    """Write the snapshot of ``as_of`` as ``build(base)``, base being the store before ``as_of``.

    The base is the latest completed earlier snapshot, else ``initial``; the
    snapshot read is never the one written, so reruns give the same result.
    """
    base = store.base_for(as_of, initial)
    return store.write(as_of, build(base))


def run_counter_days(store: SnapshotStore, initial: DataFrame, orders: DataFrame, start: DateLike, end: DateLike) -> list[dt.date]:
    """Apply the limousine counter for run dates ``start``..``end``, one snapshot per day.

    Days whose snapshot is already committed are skipped, so a restart resumes
    after the last completed day; every other day is built from the snapshot of
    the day before it, so no day is counted twice. Returns the days written.
    """
    first, last = as_date(start), as_date(end)
    if last < first:
        raise ValueError("end must not be before start")
    written = []
    day = first
    while day <= last:
        if not store.is_complete(day):
            run_day = day
            build_snapshot(store, initial, run_day, lambda base: counter.usage_counter(base, orders, run_day))
            written.append(day)
        day += dt.timedelta(days=1)
    return written


def run_counter_range(store: SnapshotStore, initial: DataFrame, orders: DataFrame, start: DateLike, end: DateLike) -> str:
    """Apply run dates ``start``..``end`` in one pass, written as the snapshot of ``end``.

    The base is the store before ``start``; a rerun rebuilds the same snapshot.
    """
    base = store.base_for(start, initial)
    return store.write(end, counter.usage_counter_backfill(base, orders, start, end))


# The two store refreshes as DuckDB SQL, composed from the tag jobs' statements.
DMP_USER_PROFILE_BUILD_SQL = f"""
WITH c AS ({cards.CARD_TIERS_SQL}),
u AS ({usage.USAGE_TIERS_SQL}),
p AS (
  SELECT coalesce(u.id, c.id) AS id, coalesce(u.longTengId, c.longTengId) AS longTengId,
         u.limousineUsage, u.restaurantUsage, u.parkingUsage, u.vvipUsage, u.cipUsage,
         c.cardType, coalesce(u.updateTime, c.updateTime) AS updateTime
  FROM c FULL OUTER JOIN u ON c.id = u.id
)
SELECT coalesce(p.id, s.id) AS id, coalesce(p.longTengId, s.longTengId) AS longTengId,
       coalesce(p.limousineUsage, s.limousineUsage) AS limousineUsage,
       coalesce(p.restaurantUsage, s.restaurantUsage) AS restaurantUsage,
       coalesce(p.parkingUsage, s.parkingUsage) AS parkingUsage,
       coalesce(p.vvipUsage, s.vvipUsage) AS vvipUsage,
       coalesce(p.cipUsage, s.cipUsage) AS cipUsage,
       coalesce(p.cardType, s.cardType) AS cardType,
       coalesce(p.updateTime, s.updateTime) AS updateTime
FROM dmp_user s FULL OUTER JOIN p ON s.id = p.id
"""

CIP_PROFILE_BUILD_SQL = f"""
WITH tl AS ({cards.CARD_TIER_LIST_SQL}),
s1 AS (
  SELECT coalesce(s.id, tl.id) AS id, coalesce(tl.userId, s.userId) AS userId, s.restaurantCode,
         s.averageOrderAmount, s.limousineUsageNum, coalesce(tl.cardType, s.cardType) AS cardType
  FROM cip_user s FULL OUTER JOIN tl ON s.id = tl.id AND s.restaurantCode IS NULL
),
av AS ({spend.AVERAGE_ORDER_AMOUNT_SQL}),
s2 AS (
  SELECT coalesce(av.id, s1.id) AS id, coalesce(s1.userId, av.userId) AS userId,
         coalesce(s1.restaurantCode, av.restaurantCode) AS restaurantCode,
         coalesce(av.averageOrderAmount, s1.averageOrderAmount) AS averageOrderAmount,
         s1.limousineUsageNum, s1.cardType
  FROM s1 FULL OUTER JOIN av ON s1.userId = av.userId AND s1.restaurantCode = av.restaurantCode
),
d AS ({counter.DAILY_USAGE_DELTA_SQL})
SELECT coalesce(s2.id, d.id) AS id, coalesce(s2.userId, d.userId) AS userId, s2.restaurantCode,
       s2.averageOrderAmount,
       CASE WHEN d.id IS NULL THEN s2.limousineUsageNum
            ELSE coalesce(s2.limousineUsageNum, 0) + d.limousineUsageNum END AS limousineUsageNum,
       s2.cardType
FROM s2 FULL OUTER JOIN d ON s2.id = d.id AND s2.restaurantCode IS NULL
"""
