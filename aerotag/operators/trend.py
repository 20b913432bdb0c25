"""How many users had high or normal use of each product at every month's end.

The usage periods of neighbouring report dates overlap. Instead of joining every order
to the dates it counts for, an order adds one to its user's count at the first of them
and takes it away after the last. Sums of these changes, over months, give each user's
count; the labels that users gain and lose, summed the same way, give the report.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotag.functions import dates
from aerotag.functions.usage_labels import PRODUCTS, usage_label
from aerotag.operators.usage import DEFAULT_DAYS, complete_orders


def last_report_date(as_of: dates.DateLike) -> dt.date:
    """The last end of a month up to ``as_of``."""
    after = dates.as_date(as_of) + dt.timedelta(days=1)
    return after.replace(day=1) - dt.timedelta(days=1)


def _changes(*pairs: tuple[Column, int]) -> Column:
    """Rows of (month, change); a month stands for its first day."""
    return F.inline(F.array(*(F.struct(month.alias("month"), F.lit(n).cast("long").alias("change")) for month, n in pairs)))


def usage_tier_trend(orders: DataFrame, as_of: dates.DateLike, days: int = DEFAULT_DAYS) -> DataFrame:
    """Number of users with each usage label on the last day of every month up to ``as_of``.

    An order counts on report dates from its own date to ``days`` days later; later
    orders never count for an earlier date. Months in which nobody has a label have no row.
    """
    last = last_report_date(as_of)
    placed, until = F.to_date("cdate"), F.date_add(F.to_date("cdate"), days)
    first_month = F.trunc(placed, "month").cast("date")
    # The order no longer counts at the end of this month: the one that its period does not reach the end of.
    past_month = F.trunc(F.date_add(until, 1), "month").cast("date")
    used = complete_orders(orders).where((F.col("cdate") < dates.midnight(last + dt.timedelta(days=1))) & F.col("order_type").isin(*(p.order_type for p in PRODUCTS)))
    changes = used.where(first_month < past_month).select("user_id", "order_type", _changes((first_month, 1), (past_month, -1)))
    changes = changes.groupBy("user_id", "order_type", "month").agg(F.sum("change").alias("change"))

    months = Window.partitionBy("user_id", "order_type").orderBy("month")
    counts = changes.select("order_type", "month", F.sum("change").over(months).alias("count"), F.lead("month").over(months).alias("next"))
    label = reduce(lambda c, p: c.when(F.col("order_type") == p.order_type, usage_label(p, F.col("count"))), PRODUCTS, F.when(F.lit(False), F.lit("")))
    held = counts.select(label.alias("label"), "month", "next").where("label is not null")
    gains = held.select("label", _changes((F.col("month"), 1), (F.col("next"), -1))).groupBy("label", "month").agg(F.sum("change").alias("change"))

    rising = Window.partitionBy("label").orderBy("month")  # at most a row for each month
    users = gains.select("label", "month", F.sum("change").over(rising).alias("users"), F.lead("month").over(rising).alias("next")).where("users > 0")
    month = F.explode(F.sequence("month", F.add_months("next", -1), F.expr("interval 1 month"))).alias("month")
    return users.select("label", "users", month).select(F.last_day("month").alias("report_date"), "label", "users").where(F.col("report_date") <= F.lit(last))


# The same report as DuckDB SQL. {as_of} is the run date, {days} the length of the period.
USAGE_TIER_TREND_SQL = """
WITH dates AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS report_date
  FROM range(DATE '2000-01-01', DATE '{as_of}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
  WHERE last_day(CAST(m AS DATE)) <= DATE '{as_of}'
), counts AS (
  SELECT report_date, user_id, order_type, count(*) AS n
  FROM dates JOIN tb_order ON CAST(cdate AS DATE) BETWEEN report_date - {days} AND report_date
  WHERE user_id IS NOT NULL AND order_no IS NOT NULL
  GROUP BY ALL
), labels AS (
  SELECT report_date, CASE order_type
      WHEN '3' THEN CASE WHEN n >= 3 THEN '礼宾车高使用率' ELSE '礼宾车一般使用率' END
      WHEN '10' THEN CASE WHEN n >= 5 THEN '机场餐厅高使用率' ELSE '机场餐厅一般使用率' END
      WHEN '11' THEN CASE WHEN n >= 3 THEN '代客泊车高使用率' ELSE '代客泊车一般使用率' END
      WHEN '4' THEN CASE WHEN n >= 3 THEN '要客通高使用率' ELSE '要客通一般使用率' END
      WHEN '7' THEN CASE WHEN n >= 3 THEN 'CIP高使用率' ELSE 'CIP一般使用率' END END AS label
  FROM counts
)
SELECT report_date, label, count(*) AS users FROM labels WHERE label IS NOT NULL GROUP BY ALL
"""
