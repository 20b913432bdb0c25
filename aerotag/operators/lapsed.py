"""Correcting the usage tags of users who stopped using a product.

The daily usage tag writes labels for products in use alone, so a user who stops keeps
the last one. This job finds stored labels without a recent order behind them and sets
them to the product's "never uses" label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotag.functions import dates, keys
from aerotag.functions.usage_labels import PRODUCTS
from aerotag.operators.usage import DEFAULT_DAYS, recent_orders
from aerotag.sources.schemas import USAGE_FIELDS


def lapsed_usage_tiers(stored: DataFrame, orders: DataFrame, as_of: dates.DateLike, updated_at: str | None, days: int = DEFAULT_DAYS) -> DataFrame:
    """A patch for each stored profile with a label for a product its user has not used of late.

    Lapsed fields hold the "never uses" label, other usage fields are null and stay as
    stored. Once the patches are upserted, the job finds nothing more.
    """
    used = recent_orders(orders, as_of, days).where(F.col("order_type").isin(*(p.order_type for p in PRODUCTS)))
    used = used.groupBy(keys.user_text("user_id").alias("user")).agg(*(F.bool_or(F.col("order_type") == p.order_type).alias(f"uses_{p.short}") for p in PRODUCTS))
    tagged = stored.select("id", keys.profile_user("id").alias("longTengId"), *USAGE_FIELDS)
    both = tagged.join(used, F.col("longTengId") == F.col("user"), "left")
    never = {
        p.field: F.when((F.col(p.field) != p.never) & ~F.coalesce(f"uses_{p.short}", F.lit(False)), F.lit(p.never)).alias(p.field) for p in PRODUCTS
    }
    patches = both.select("id", "longTengId", *(never[f] for f in USAGE_FIELDS), F.lit(updated_at).cast("string").alias("updateTime"))
    return patches.where(F.coalesce(*USAGE_FIELDS).isNotNull())


# The same patches as DuckDB SQL. {first_day} is the run date minus the days of the period.
LAPSED_USAGE_TIERS_SQL = """
WITH used AS (
  SELECT DISTINCT CAST(user_id AS VARCHAR) AS u, order_type AS t FROM tb_order
  WHERE order_no IS NOT NULL AND cdate >= TIMESTAMP '{first_day} 00:00:00'
), s AS (SELECT *, split_part(id, '*', 1) AS u FROM dmp_user),
p AS (
  SELECT id, u AS longTengId,
    CASE WHEN limousineUsage <> '从不使用礼宾车' AND (u, '3') NOT IN (SELECT (u, t) FROM used WHERE u IS NOT NULL AND t IS NOT NULL) THEN '从不使用礼宾车' END AS limousineUsage,
    CASE WHEN restaurantUsage <> '从不使用机场餐厅' AND (u, '10') NOT IN (SELECT (u, t) FROM used WHERE u IS NOT NULL AND t IS NOT NULL) THEN '从不使用机场餐厅' END AS restaurantUsage,
    CASE WHEN parkingUsage <> '从不使用代客泊车' AND (u, '11') NOT IN (SELECT (u, t) FROM used WHERE u IS NOT NULL AND t IS NOT NULL) THEN '从不使用代客泊车' END AS parkingUsage,
    CASE WHEN vvipUsage <> '从不使用要客通' AND (u, '4') NOT IN (SELECT (u, t) FROM used WHERE u IS NOT NULL AND t IS NOT NULL) THEN '从不使用要客通' END AS vvipUsage,
    CASE WHEN cipUsage <> '从不使用CIP' AND (u, '7') NOT IN (SELECT (u, t) FROM used WHERE u IS NOT NULL AND t IS NOT NULL) THEN '从不使用CIP' END AS cipUsage,
    '{updated_at}' AS updateTime
  FROM s
)
SELECT * FROM p WHERE coalesce(limousineUsage, restaurantUsage, parkingUsage, vvipUsage, cipUsage) IS NOT NULL
"""
