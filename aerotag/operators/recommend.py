"""Products that buyers of the same products also bought.

Users who bought the same products get the same recommendations, so all work is done
once for each distinct basket. How many users bought two products together is counted
from the baskets, weighted by their users, and summed over a basket's own products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotag.operators.spend import order_detail_amounts

RECOMMENDED = 10


def user_baskets(details: DataFrame, orders: DataFrame) -> DataFrame:
    """The distinct products of each user, sorted, and a key of the basket."""
    bought = order_detail_amounts(details, orders).select("user_id", "pro_code").distinct()
    baskets = bought.groupBy("user_id").agg(F.sort_array(F.collect_list("pro_code")).alias("products"))
    return baskets.withColumn("basket", F.unhex(F.md5(F.to_json("products").cast("binary"))))


def product_recommendations(baskets: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """The ``k`` products that score highest for each user of ``baskets`` (user_id, products, basket).

    A product the user has not bought scores, for each product they have, the number of users
    who bought both. Equal scores rank by product code. ``baskets`` is read several times:
    pass a written table.

    A user who bought nearly everything, such as an agency, is one basket among all; its pairs
    of products are dealt out by the first of them.
    """
    kinds = baskets.groupBy("basket").agg(F.first("products").alias("products"), F.count("*").alias("users"))
    # Few rows become many where they are joined, so they keep all partitions instead of being merged for their size.
    parts = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    items = kinds.select("basket", "users", "products", F.explode("products").alias("pro_code")).repartition("basket", "pro_code")
    pairs = items.select("pro_code", "users", F.explode("products").alias("also")).where("also != pro_code")
    together = pairs.groupBy("pro_code", "also").agg(F.sum("users").alias("buyers")).repartition(parts, "also")

    scores = items.select("basket", "pro_code").join(together, "pro_code").groupBy("basket", "also").agg(F.sum("buyers").alias("score"))
    scores = scores.join(items.select("basket", F.col("pro_code").alias("also")), ["basket", "also"], "left_anti")
    order = Window.partitionBy("basket").orderBy(F.desc("score"), "also")
    best = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return baskets.select("user_id", "basket").join(best, "basket").select("user_id", "rank", F.col("also").alias("pro_code"), "score")


# The same recommendations as DuckDB SQL. {k} is how many each user gets.
PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (
  SELECT DISTINCT o.user_id AS u, d.pro_code AS p FROM tb_order_cip d JOIN tb_order o ON d.order_no = o.order_no
  WHERE d.pro_code IS NOT NULL AND o.user_id IS NOT NULL AND o.actual_amount IS NOT NULL
), c AS (SELECT x.p AS p, y.p AS q, count(*) AS n FROM b x JOIN b y ON x.u = y.u AND x.p <> y.p GROUP BY ALL),
s AS (
  SELECT b.u, c.q, CAST(sum(c.n) AS BIGINT) AS score FROM b JOIN c ON b.p = c.p
  WHERE NOT EXISTS (SELECT 1 FROM b o WHERE o.u = b.u AND o.p = c.q) GROUP BY ALL
)
SELECT u AS user_id, CAST(row_number() OVER (PARTITION BY u ORDER BY score DESC, q) AS INTEGER) AS rank, q AS pro_code, score
FROM s QUALIFY rank <= {k}
"""
