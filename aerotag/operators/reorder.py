"""The chance that a user orders again in the coming month.

The month before the run date shows who ordered again: a logistic regression learns from
what was known of each user before that month who ordered in it, and is then applied
to what is known now. Both views of a user come from one pass over the orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotag.functions import dates
from aerotag.operators.usage import complete_orders

DEFAULT_DAYS = 30
# What is known of a user: days with orders in all and in the recent past (in periods), and periods since the last one.
RECENT_PERIODS = (1, 3, 6)
FEATURES = ("ordered", *(f"ordered_{n}" for n in RECENT_PERIODS), "since")


def _view(before: dt.date, days: int) -> Column:
    """A user's features from the days with orders before a day, null if there are none."""
    day, end = F.col("day"), F.lit(before)
    known = day < end
    recent = [F.count_if(known & (day >= F.lit(before - dt.timedelta(days=n * days)))) for n in RECENT_PERIODS]
    since = F.datediff(end, F.max(F.when(known, day))) / days
    logs = [F.log1p(c.cast("double")).alias(f) for c, f in zip((F.count_if(known), *recent, since), FEATURES)]
    return F.when(F.count_if(known) > 0, F.struct(*logs))


def reorder_features(orders: DataFrame, as_of: dates.DateLike, days: int = DEFAULT_DAYS) -> DataFrame:
    """For each user with a complete order before ``as_of``: what is known ``now``, what was known ``days``
    days ``earlier`` (null for users new since), and whether the user ordered in between (``again``, 0 or 1).
    """
    as_of = dates.as_date(as_of)
    start = as_of - dt.timedelta(days=days)
    known = complete_orders(orders).where(F.col("cdate") < dates.midnight(as_of))
    return known.select("user_id", F.to_date("cdate").alias("day")).distinct().groupBy("user_id").agg(
        _view(as_of, days).alias("now"),
        _view(start, days).alias("earlier"),
        F.max((F.col("day") >= F.lit(start)).cast("double")).alias("again"),
    )


def reorder_chance(features: DataFrame) -> DataFrame:
    """The chance of another order for each user of ``reorder_features``: user_id, chance.

    ``features`` is read several times, so pass a written table. Where the past period shows
    only users of one kind, or none, everyone gets the same chance: the share that ordered, with one user of
    each kind added.
    """
    past = features.where("earlier is not null").select("earlier.*", "again")
    users, again = past.agg(F.count("*"), F.coalesce(F.sum("again"), F.lit(0.0))).first()
    if not 0 < again < users:
        return features.select("user_id", F.lit((again + 1) / (users + 2)).alias("chance"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(past)
    model = LogisticRegression(labelCol="again", regParam=1e-4).fit(rows)
    # Scored as a plain expression, which needs no pass through the model's own vectors.
    z = sum((F.col(f"now.{f}") * float(w) for f, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return features.select("user_id", (1 / (1 + F.exp(-z))).alias("chance"))
