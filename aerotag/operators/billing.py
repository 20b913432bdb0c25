"""Monthly use of services by the card holders of each issuer, the basis for billing issuers.

An order is charged to the card that its user had bound last when ordering. Matching every
order with all bindings of its user would multiply the rows of busy accounts, so orders and
bindings are put in one timeline, cut by user and day: a running maximum finds the last
binding of the same day, and orders before the first one of their day take the last binding of an
earlier day. That second step sees the sums of each day only, so an account with a large
part of all orders is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotag.functions import amounts
from aerotag.operators.cards import NO_ISSUER, valid_cards


def issuer_monthly_use(orders: DataFrame, bindings: DataFrame, cards: DataFrame) -> DataFrame:
    """Orders, users and amount of each month and issuer: month, agentid, orders, users, amount.

    Every order with a user and a time counts once, copies of a row left out. Its card is that of the
    user's latest binding so far to a valid card (of equally late ones, the greatest binding id;
    of cards that share a code, the greatest card id). Without one it counts under issuer -1.
    """
    issuers = valid_cards(cards).groupBy("dragoncode").agg(F.max_by("agentid", "dragoncardid").alias("agentid"))
    bound = bindings.where("user_id is not null and createtime is not null").join(issuers, "dragoncode").select(
        "user_id", F.col("createtime").alias("time"), F.struct("createtime", "id", "agentid").alias("binding")
    )
    placed = orders.where("user_id is not null and cdate is not null").dropDuplicates(["id"]).select(
        "user_id", F.col("cdate").alias("time"), amounts.exact(F.col("actual_amount")).alias("amount")
    )
    timeline = placed.unionByName(bound, allowMissingColumns=True).withColumn("day", F.unix_date(F.to_date("time")))

    so_far = Window.partitionBy("user_id", "day").orderBy("time")  # with all rows of the same time
    days = timeline.withColumn("binding", F.max("binding").over(so_far)).groupBy("user_id", "day", "binding").agg(
        F.count("amount").alias("orders"), F.sum("amount").alias("amount")
    )
    earlier = Window.partitionBy("user_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    charged = days.withColumn("binding", F.coalesce("binding", F.max("binding").over(earlier))).where("orders > 0")
    per_user = charged.groupBy(
        "user_id",
        F.trunc(F.date_from_unix_date("day"), "month").alias("month"),
        F.coalesce("binding.agentid", F.lit(NO_ISSUER).cast("long")).alias("agentid"),
    ).agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    return per_user.groupBy("month", "agentid").agg(
        F.sum("orders").alias("orders"), F.count("user_id").alias("users"), amounts.to_cents(F.sum("amount")).alias("amount")
    )


# The same result as DuckDB SQL, which pairs every order with all earlier bindings of its user.
ISSUER_MONTHLY_USE_SQL = """
WITH issuers AS (
  SELECT dragoncode, arg_max(agentid, dragoncardid) AS agentid FROM tbldragoncard
  WHERE agentid <> -1 AND dragoncode IS NOT NULL AND balancetype IS NOT NULL GROUP BY dragoncode
), bound AS (
  SELECT b.id AS binding, user_id, createtime, agentid FROM tb_bindrecord b JOIN issuers USING (dragoncode)
), placed AS (
  SELECT DISTINCT id, user_id, cdate, actual_amount FROM tb_order WHERE user_id IS NOT NULL AND cdate IS NOT NULL
), charged AS (
  SELECT p.*, coalesce(agentid, -1) AS agentid
  FROM placed p LEFT JOIN bound b ON b.user_id = p.user_id AND createtime <= cdate
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY createtime DESC NULLS LAST, binding DESC) = 1
)
SELECT CAST(date_trunc('month', cdate) AS DATE) AS month, agentid, count(*) AS orders,
       count(DISTINCT user_id) AS users, round(coalesce(sum(actual_amount), 0), 2) AS amount
FROM charged GROUP BY ALL
"""
