"""Sums of money that come out the same however Spark splits and orders the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact(amount: Column) -> Column:
    """A DOUBLE amount as a decimal, which sums without rounding; null, NaN and infinities are 0."""
    return F.coalesce(amount.try_cast("decimal(18,4)"), F.lit(0).cast("decimal(18,4)"))


def to_cents(total: Column) -> Column:
    """A sum of exact amounts, rounded to the cent, as DOUBLE."""
    return F.round(total, 2).cast("double")
