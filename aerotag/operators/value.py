"""The value tag: how recently, how often and for how much each user ordered, from 1 to 5.

A score says in which fifth of all users a value lies. Ranking all users would sort them in
one task. Instead four cuts for each measure are found, and each user is compared
with them: from the number of users of each last day and each order count, of which there are
few, and for amounts from quantiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotag.functions import amounts, dates

SCORES = 5
# Amounts are cut within one part in this many of the right share of users.
ACCURACY = 10_000


def user_activity(orders: DataFrame, as_of: dates.DateLike) -> DataFrame:
    """Each user's last order day, orders and amount up to ``as_of``; copies of an order row count once."""
    until = dates.midnight(dates.as_date(as_of) + dt.timedelta(days=1))
    placed = orders.where(F.col("user_id").isNotNull() & (F.col("cdate") < until)).dropDuplicates(["id"])
    return placed.groupBy("user_id").agg(
        F.to_date(F.max("cdate")).alias("last_order"),
        F.count("*").alias("orders"),
        amounts.to_cents(F.sum(amounts.exact(F.col("actual_amount")))).alias("amount"),
    )


def _cuts(activity: DataFrame, measure: str) -> list:
    """For each score but the last, the least value up to which the score's share of users lies.

    Exact. One task sees a row for each distinct value: n distinct order counts take n * n / 2 orders.
    """
    up_to = F.sum("count").over(Window.orderBy(measure))
    ranked = activity.groupBy(measure).count().select(measure, up_to.alias("up_to"), F.sum("count").over(Window.partitionBy()).alias("all"))
    return list(ranked.agg(*(F.min(F.when(F.col("up_to") * SCORES >= F.col("all") * k, F.col(measure))) for k in range(1, SCORES))).first())


def user_value_scores(activity: DataFrame) -> DataFrame:
    """``activity`` with a score for each measure: 1 plus the fifths of all users that are surely lower.

    Equal values score alike, and a greater one never scores lower. ``activity`` is read several
    times, so pass a written table.
    """
    shares = [k / SCORES for k in range(1, SCORES)]
    cuts = {
        "recency_score": ("last_order", _cuts(activity, "last_order")),
        "frequency_score": ("orders", _cuts(activity, "orders")),
        "amount_score": ("amount", activity.agg(F.percentile_approx("amount", shares, ACCURACY)).first()[0] or []),
    }
    return activity.select("*", *(
        sum(((F.col(measure) > F.lit(cut)).cast("int") for cut in at if cut is not None), F.lit(1)).alias(score)
        for score, (measure, at) in cuts.items()
    ))


# The same result as DuckDB SQL. {as_of} is the run date.
USER_VALUE_SCORES_SQL = """
WITH activity AS (
  SELECT user_id, CAST(max(cdate) AS DATE) AS last_order, count(*) AS orders, round(coalesce(sum(actual_amount), 0), 2) AS amount
  FROM (SELECT DISTINCT id, user_id, cdate, actual_amount FROM tb_order)
  WHERE user_id IS NOT NULL AND CAST(cdate AS DATE) <= DATE '{as_of}' GROUP BY user_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS amount_score
FROM activity
"""
