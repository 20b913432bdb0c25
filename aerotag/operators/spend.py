"""Average spend tag: mean order amount per user and product.

Each order product line is attached to its order's buyer and whole order amount
(one inner join on the order number; both sides shuffle by it, and the order
side is pruned to four columns at the scan). The mean is then taken per
(user, product) with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotag.functions import keys


def order_detail_amounts(details: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per (product line, order row) sharing an order number."""
    lines = details.where(F.col("order_no").isNotNull() & F.col("pro_code").isNotNull()).select("order_no", "pro_code")
    buyers = orders.where(
        F.col("order_no").isNotNull() & F.col("user_id").isNotNull() & F.col("actual_amount").isNotNull()
    ).select("order_no", "user_id", "actual_amount")
    return lines.join(buyers, "order_no").select("order_no", "user_id", "pro_code", "actual_amount")


def average_order_amount(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean whole-order amount per (user, product), as service-store rows.

    ``id`` is the user id followed directly by the product code, so two groups may
    share it; both rows are returned and the store keys them by (userId,
    restaurantCode).
    """
    # Grouped by the store's own key (userId text, restaurantCode), so merging
    # into the service store reuses this shuffle.
    groups = order_detail_amounts(details, orders).groupBy(
        keys.user_text("user_id").alias("userId"), F.col("pro_code").alias("restaurantCode")
    ).agg(F.avg("actual_amount").alias("avg_amount"))
    return groups.select(
        F.concat("userId", "restaurantCode").alias("id"),
        "userId",
        "restaurantCode",
        F.col("avg_amount").cast("float").alias("averageOrderAmount"),
    )


# The same results as DuckDB SQL.
ORDER_DETAIL_AMOUNTS_SQL = """
SELECT d.order_no, o.user_id, d.pro_code, o.actual_amount
FROM tb_order_cip d JOIN tb_order o ON d.order_no = o.order_no
WHERE d.order_no IS NOT NULL AND d.pro_code IS NOT NULL
  AND o.user_id IS NOT NULL AND o.actual_amount IS NOT NULL
"""

AVERAGE_ORDER_AMOUNT_SQL = f"""
SELECT CAST(user_id AS VARCHAR) || pro_code AS id, CAST(user_id AS VARCHAR) AS userId,
       pro_code AS restaurantCode, CAST(avg(actual_amount) AS FLOAT) AS averageOrderAmount
FROM ({ORDER_DETAIL_AMOUNTS_SQL}) a GROUP BY user_id, pro_code
"""
