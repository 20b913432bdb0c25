"""Usage tags: how much each user used five airport products in the recent past.

An order counts when it names its user, order number, order type and time and
was placed on or after midnight of the run date minus ``days`` (later dates,
including future and mistyped years, count too). Of orders landed by day, only the
days asked for are read.

All per-user work is one ``groupBy(user_id)`` with one conditional count per
product: fixed-width partial aggregation before a single shuffle, so a user with
a tenth of all orders costs one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotag.functions import dates, keys
from aerotag.functions.usage_labels import PRODUCTS, usage_label
from aerotag.sources.order_days import placed_between
from aerotag.sources.schemas import USAGE_FIELDS

DEFAULT_DAYS = 180

_REQUIRED = ("user_id", "order_no", "order_type", "cdate")


def complete_orders(orders: DataFrame) -> DataFrame:
    """Orders with user, order number, order type and time all present."""
    cond = None
    for name in _REQUIRED:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return orders.where(cond)


def recent_orders(orders: DataFrame, as_of: dates.DateLike, days: int = DEFAULT_DAYS) -> DataFrame:
    """Complete orders at most ``days`` calendar days old (future dates included)."""
    first_day = dates.as_date(as_of) - dt.timedelta(days=days)
    return complete_orders(orders).where(placed_between(orders, first_day)).select(
        "id", "user_id", "order_no", "order_type", "cdate"
    )


def usage_counts(orders: DataFrame, as_of: dates.DateLike, days: int = DEFAULT_DAYS) -> DataFrame:
    """Recent order rows per (user_id, order_type); types compared as exact text."""
    return recent_orders(orders, as_of, days).groupBy("user_id", "order_type").agg(F.count(F.lit(1)).alias("count"))


def _product_counts(orders: DataFrame, as_of: dates.DateLike, days: int) -> DataFrame:
    """One row per recently active user with a count per tagged product (0 if none)."""
    return recent_orders(orders, as_of, days).groupBy("user_id").agg(
        *[F.count_if(F.col("order_type") == F.lit(p.order_type)).alias(p.short) for p in PRODUCTS]
    )


def usage_count_pivot(orders: DataFrame, as_of: dates.DateLike, days: int = DEFAULT_DAYS) -> DataFrame:
    """Recent counts of the five products side by side, one row per active user."""
    counts = _product_counts(orders, as_of, days)
    return counts.select("user_id", "limousine", "vvip", "cip", "restaurant", "parking")


def usage_tiers(
    orders: DataFrame,
    as_of: dates.DateLike,
    updated_at: str | None,
    days: int = DEFAULT_DAYS,
    fill_never: bool = False,
) -> DataFrame:
    """The usage tag as one profile patch per recently active user.

    A product without recent orders is null (left alone by the upsert), or its
    "never uses" label with ``fill_never``.
    """
    # Counted per profile document id (one per user), so folding these rows into
    # the user profile store on id reuses this shuffle.
    counts = recent_orders(orders, as_of, days).groupBy(keys.profile_id("user_id").alias("id")).agg(
        *[F.count_if(F.col("order_type") == F.lit(p.order_type)).alias(p.short) for p in PRODUCTS],
    )
    fields = {p.field: usage_label(p, F.col(p.short), fill_never).alias(p.field) for p in PRODUCTS}
    return counts.select(
        "id",
        keys.profile_user().alias("longTengId"),
        *[fields[f] for f in USAGE_FIELDS],
        F.lit(updated_at).cast("string").alias("updateTime"),
    )


def usage_tier_patches(orders: DataFrame, as_of: dates.DateLike, updated_at: str | None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Sparse patches, one per (user, order type): only that type's field is set."""
    counts = usage_counts(orders, as_of, days)
    by_field = {
        p.field: F.when(F.col("order_type") == F.lit(p.order_type), usage_label(p, F.col("count"))).alias(p.field)
        for p in PRODUCTS
    }
    return counts.select(
        keys.profile_id("user_id").alias("id"),
        keys.user_text("user_id").alias("longTengId"),
        "order_type",
        *[by_field[f] for f in USAGE_FIELDS],
        F.lit(updated_at).cast("string").alias("updateTime"),
    )


def order_age_days(orders: DataFrame, as_of: dates.DateLike) -> DataFrame:
    """Age in whole calendar days of every dated order; negative for future dates."""
    return orders.where(F.col("cdate").isNotNull()).select(
        "id", "order_no", dates.age_days(F.col("cdate"), as_of).alias("age_days")
    )


def date_span_days(orders: DataFrame, as_of: dates.DateLike) -> DataFrame:
    """Signed day span between each order's date and the run date, both as yyyyMMdd text."""
    end = F.lit(dates.as_date(as_of).strftime("%Y%m%d"))
    return orders.where(F.col("cdate").isNotNull()).select(
        "id", "order_no", dates.day_span(dates.yyyymmdd(F.col("cdate")), end).alias("span_days")
    )


# The same results as DuckDB SQL. {first_day} is as_of minus days, {as_of} the run date.
RECENT_ORDERS_SQL = """
SELECT id, user_id, order_no, order_type, cdate FROM tb_order
WHERE user_id IS NOT NULL AND order_no IS NOT NULL AND order_type IS NOT NULL AND cdate IS NOT NULL
  AND cdate >= TIMESTAMP '{first_day} 00:00:00'
"""

USAGE_COUNTS_SQL = f"""
SELECT user_id, order_type, count(*) AS count FROM ({RECENT_ORDERS_SQL}) r GROUP BY user_id, order_type
"""

USAGE_COUNT_PIVOT_SQL = f"""
SELECT user_id,
       count(*) FILTER (WHERE order_type = '3') AS limousine,
       count(*) FILTER (WHERE order_type = '4') AS vvip,
       count(*) FILTER (WHERE order_type = '7') AS cip,
       count(*) FILTER (WHERE order_type = '10') AS restaurant,
       count(*) FILTER (WHERE order_type = '11') AS parking
FROM ({RECENT_ORDERS_SQL}) r GROUP BY user_id
"""

_LABELS_SQL = """
CASE WHEN limousine >= 3 THEN '礼宾车高使用率' WHEN limousine >= 1 THEN '礼宾车一般使用率' {never_limousine} END AS limousineUsage,
CASE WHEN restaurant >= 5 THEN '机场餐厅高使用率' WHEN restaurant >= 1 THEN '机场餐厅一般使用率' {never_restaurant} END AS restaurantUsage,
CASE WHEN parking >= 3 THEN '代客泊车高使用率' WHEN parking >= 1 THEN '代客泊车一般使用率' {never_parking} END AS parkingUsage,
CASE WHEN vvip >= 3 THEN '要客通高使用率' WHEN vvip >= 1 THEN '要客通一般使用率' {never_vvip} END AS vvipUsage,
CASE WHEN cip >= 3 THEN 'CIP高使用率' WHEN cip >= 1 THEN 'CIP一般使用率' {never_cip} END AS cipUsage
"""

_NO_NEVER = dict(never_limousine="", never_restaurant="", never_parking="", never_vvip="", never_cip="")
_NEVER = dict(
    never_limousine="ELSE '从不使用礼宾车'",
    never_restaurant="ELSE '从不使用机场餐厅'",
    never_parking="ELSE '从不使用代客泊车'",
    never_vvip="ELSE '从不使用要客通'",
    never_cip="ELSE '从不使用CIP'",
)


def _usage_tiers_sql(never: dict) -> str:
    labels = _LABELS_SQL.format(**never)
    return (
        "SELECT CAST(user_id AS VARCHAR) || '*' AS id, CAST(user_id AS VARCHAR) AS longTengId,\n"
        + labels
        + ", '{updated_at}' AS updateTime FROM ("
        + USAGE_COUNT_PIVOT_SQL
        + ") p"
    )


USAGE_TIERS_SQL = _usage_tiers_sql(_NO_NEVER)
USAGE_TIERS_FILL_NEVER_SQL = _usage_tiers_sql(_NEVER)

USAGE_TIER_PATCHES_SQL = f"""
SELECT CAST(user_id AS VARCHAR) || '*' AS id, CAST(user_id AS VARCHAR) AS longTengId, order_type,
  CASE WHEN order_type = '3' THEN CASE WHEN count >= 3 THEN '礼宾车高使用率' ELSE '礼宾车一般使用率' END END AS limousineUsage,
  CASE WHEN order_type = '10' THEN CASE WHEN count >= 5 THEN '机场餐厅高使用率' ELSE '机场餐厅一般使用率' END END AS restaurantUsage,
  CASE WHEN order_type = '11' THEN CASE WHEN count >= 3 THEN '代客泊车高使用率' ELSE '代客泊车一般使用率' END END AS parkingUsage,
  CASE WHEN order_type = '4' THEN CASE WHEN count >= 3 THEN '要客通高使用率' ELSE '要客通一般使用率' END END AS vvipUsage,
  CASE WHEN order_type = '7' THEN CASE WHEN count >= 3 THEN 'CIP高使用率' ELSE 'CIP一般使用率' END END AS cipUsage,
  '{{updated_at}}' AS updateTime
FROM ({USAGE_COUNTS_SQL}) c
"""

ORDER_AGE_DAYS_SQL = """
SELECT id, order_no, CAST(DATE '{as_of}' - CAST(cdate AS DATE) AS INTEGER) AS age_days
FROM tb_order WHERE cdate IS NOT NULL
"""

DATE_SPAN_DAYS_SQL = """
SELECT id, order_no,
       CAST(date_diff('day', try_strptime(strftime(cdate, '%Y%m%d'), '%Y%m%d'),
                      try_strptime('{as_of_compact}', '%Y%m%d')) AS INTEGER) AS span_days
FROM tb_order WHERE cdate IS NOT NULL
"""
