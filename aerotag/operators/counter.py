"""The daily limousine counter of the service store.

Each run date adds the previous day's limousine order rows per user to the
user's stored counter (a missing counter counts as 0; a user new to the store
gets a counter document). The transform only adds; reruns and backfills are
made safe by the store writer, which always builds the snapshot of a run date
from the snapshot before it (see ``aerotag.sources.snapshots``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotag.functions import dates, keys
from aerotag.functions.usage_labels import LIMOUSINE_ORDER_TYPE
from aerotag.operators.usage import complete_orders
from aerotag.sources import schemas
from aerotag.sources.order_days import placed_between

SERVICE_FIELDS = tuple(f.name for f in schemas.SERVICE_PROFILE.fields if f.name != "id")


def limousine_orders_between(orders: DataFrame, first_day: dates.DateLike, last_day: dates.DateLike) -> DataFrame:
    """Complete limousine orders (type exactly '3') dated on days first_day..last_day."""
    return complete_orders(orders).where(
        (F.col("order_type") == F.lit(LIMOUSINE_ORDER_TYPE)) & placed_between(orders, first_day, last_day)
    ).select("id", "user_id", "order_no", "cdate")


def daily_limousine_orders(orders: DataFrame, as_of: dates.DateLike) -> DataFrame:
    """Complete limousine orders of the calendar day before ``as_of``; repeated rows kept."""
    day = dates.as_date(as_of) - dt.timedelta(days=1)
    return limousine_orders_between(orders, day, day)


def _delta(limousine: DataFrame) -> DataFrame:
    # Grouped by the document id itself (one per user), so the join to the store
    # on id reuses this shuffle instead of making another.
    counts = limousine.groupBy(keys.profile_id("user_id").alias("id")).agg(F.count(F.lit(1)).alias("limousineUsageNum"))
    return counts.select("id", keys.profile_user().alias("userId"), "limousineUsageNum")


def daily_usage_delta(orders: DataFrame, as_of: dates.DateLike) -> DataFrame:
    """Per user, the number of limousine order rows of the day before ``as_of``."""
    return _delta(daily_limousine_orders(orders, as_of))


def range_usage_delta(orders: DataFrame, start: dates.DateLike, end: dates.DateLike) -> DataFrame:
    """The summed daily deltas of run dates ``start``..``end``: orders of start-1..end-1."""
    one = dt.timedelta(days=1)
    s, e = dates.as_date(start), dates.as_date(end)
    if e < s:
        raise ValueError("end must not be before start")
    return _delta(limousine_orders_between(orders, s - one, e - one))


def apply_counter(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` (unique per id) to the stored counters; unmatched deltas become documents.

    Documents of a product (``restaurantCode``) hold no counter and are left alone.
    """
    added = delta.select("id", F.col("userId").alias("added_user"), F.col("limousineUsageNum").alias("added"))
    same = (stored["id"] == added["id"]) & stored["restaurantCode"].isNull()
    number = F.when(F.col("added").isNull(), F.col("limousineUsageNum")).otherwise(F.coalesce("limousineUsageNum", F.lit(0)) + F.col("added"))
    changed = {"id": F.coalesce(stored["id"], added["id"]), "userId": F.coalesce("userId", "added_user"), "limousineUsageNum": number}
    return stored.join(added, same, "full_outer").select(*(changed.get(f, F.col(f)).alias(f) for f in ("id", *SERVICE_FIELDS)))


def usage_counter(stored: DataFrame, orders: DataFrame, as_of: dates.DateLike) -> DataFrame:
    """The service store after run date ``as_of``, from the store before it."""
    return apply_counter(stored, daily_usage_delta(orders, as_of))


def usage_counter_backfill(stored: DataFrame, orders: DataFrame, start: dates.DateLike, end: dates.DateLike) -> DataFrame:
    """The store after applying run dates ``start``..``end`` in order, in one pass.

    Addition commutes, so the summed delta of the whole range gives the same
    counters as applying each day in turn.
    """
    return apply_counter(stored, range_usage_delta(orders, start, end))


# The same results as DuckDB SQL. {first_day}..{last_day} is the range of order days.
DAILY_LIMOUSINE_ORDERS_SQL = """
SELECT id, user_id, order_no, cdate FROM tb_order
WHERE user_id IS NOT NULL AND order_no IS NOT NULL AND order_type IS NOT NULL AND cdate IS NOT NULL
  AND order_type = '3' AND cdate >= TIMESTAMP '{first_day} 00:00:00'
  AND cdate < TIMESTAMP '{last_day} 00:00:00' + INTERVAL 1 DAY
"""

DAILY_USAGE_DELTA_SQL = f"""
SELECT CAST(user_id AS VARCHAR) || '*' AS id, CAST(user_id AS VARCHAR) AS userId, count(*) AS limousineUsageNum
FROM ({DAILY_LIMOUSINE_ORDERS_SQL}) l GROUP BY user_id
"""

USAGE_COUNTER_SQL = f"""
WITH d AS ({DAILY_USAGE_DELTA_SQL})
SELECT coalesce(s.id, d.id) AS id, coalesce(s.userId, d.userId) AS userId, s.restaurantCode, s.averageOrderAmount,
       CASE WHEN d.id IS NULL THEN s.limousineUsageNum
            ELSE coalesce(s.limousineUsageNum, 0) + d.limousineUsageNum END AS limousineUsageNum,
       s.cardType
FROM cip_user s FULL OUTER JOIN d ON s.id = d.id AND s.restaurantCode IS NULL
"""
