"""Quarantine of the source rows the tag jobs cannot use.

Each job drops rows with a missing field; these views name those rows and why,
so data owners can fix them. Together with the rows the jobs keep, every source
row is accounted for exactly once. They are narrow filters over one scan and
are written as tables with ``write_quarantine``, which rebalances the few
rejected rows into reasonably sized files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotag.operators.cards import NO_ISSUER

_ORDER_FIELDS = ("user_id", "order_no", "order_type", "cdate")


def rejected_orders(orders: DataFrame) -> DataFrame:
    """Orders missing a field the usage tags need, with the names of the missing fields in order."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in _ORDER_FIELDS]))
    any_null = None
    for c in _ORDER_FIELDS:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    return orders.where(any_null).select("id", missing.alias("missing"))


def rejected_cards(cards: DataFrame) -> DataFrame:
    """Cards the card tier jobs drop, with a flag per reason."""
    flags = {
        "null_agentid": F.col("agentid").isNull(),
        "null_dragoncode": F.col("dragoncode").isNull(),
        "null_balancetype": F.col("balancetype").isNull(),
        "no_issuer": F.coalesce(F.col("agentid") == F.lit(NO_ISSUER), F.lit(False)),
    }
    any_flag = flags["null_agentid"] | flags["null_dragoncode"] | flags["null_balancetype"] | flags["no_issuer"]
    return cards.where(any_flag).select("dragoncardid", *[v.alias(k) for k, v in flags.items()])


def rejected_bindings(bindings: DataFrame) -> DataFrame:
    """Bindings missing the user or the card code."""
    nu, nd = F.col("user_id").isNull(), F.col("dragoncode").isNull()
    return bindings.where(nu | nd).select("id", nu.alias("null_user_id"), nd.alias("null_dragoncode"))


def rejected_order_details(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Order product lines the average spend tag cannot use, with a flag per reason.

    A line is rejected when it has no order number or product code, or when no
    order row with that number has both a buyer and an amount (``no_order``;
    false when the number itself is missing). The usable order numbers are
    deduplicated with a partial aggregation before the one join.
    """
    usable = (
        orders.where(F.col("order_no").isNotNull() & F.col("user_id").isNotNull() & F.col("actual_amount").isNotNull())
        .select("order_no")
        .distinct()
        .withColumn("has_order", F.lit(True))
    )
    # Lines without an order number would all meet in one task of the join.
    lines = details.select("id", "order_no", "pro_code")
    numbered = lines.where(F.col("order_no").isNotNull()).join(usable, "order_no", "left")
    lines = numbered.unionByName(lines.where(F.col("order_no").isNull()), allowMissingColumns=True)
    flags = {
        "null_order_no": F.col("order_no").isNull(),
        "null_pro_code": F.col("pro_code").isNull(),
        "no_order": F.col("order_no").isNotNull() & F.col("has_order").isNull(),
    }
    any_flag = flags["null_order_no"] | flags["null_pro_code"] | flags["no_order"]
    return lines.where(any_flag).select("id", *[v.alias(k) for k, v in flags.items()])


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected rows as a Parquet quarantine table at ``path`` (a new folder).

    Rejected rows are a thin filter over a large scan; without rebalancing, every
    input split would write its own tiny file. The rebalance hint shuffles only
    the rejected rows and lets adaptive execution pack them into files of the
    advisory size, while the scan keeps its full parallelism.
    """
    rejected.hint("rebalance").write.parquet(path)


# The same results as DuckDB SQL.
REJECTED_ORDERS_SQL = """
SELECT id, list_filter([CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN order_no IS NULL THEN 'order_no' END,
                        CASE WHEN order_type IS NULL THEN 'order_type' END, CASE WHEN cdate IS NULL THEN 'cdate' END],
                       lambda x: x IS NOT NULL) AS missing
FROM tb_order WHERE user_id IS NULL OR order_no IS NULL OR order_type IS NULL OR cdate IS NULL
"""

REJECTED_CARDS_SQL = """
SELECT dragoncardid, agentid IS NULL AS null_agentid, dragoncode IS NULL AS null_dragoncode,
       balancetype IS NULL AS null_balancetype, coalesce(agentid = -1, false) AS no_issuer
FROM tbldragoncard
WHERE agentid IS NULL OR dragoncode IS NULL OR balancetype IS NULL OR agentid = -1
"""

REJECTED_ORDER_DETAILS_SQL = """
SELECT d.id, d.order_no IS NULL AS null_order_no, d.pro_code IS NULL AS null_pro_code,
       d.order_no IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM tb_order o
         WHERE o.order_no = d.order_no AND o.user_id IS NOT NULL AND o.actual_amount IS NOT NULL) AS no_order
FROM tb_order_cip d
WHERE d.order_no IS NULL OR d.pro_code IS NULL
   OR NOT EXISTS (SELECT 1 FROM tb_order o
                  WHERE o.order_no = d.order_no AND o.user_id IS NOT NULL AND o.actual_amount IS NOT NULL)
"""

REJECTED_BINDINGS_SQL = """
SELECT id, user_id IS NULL AS null_user_id, dragoncode IS NULL AS null_dragoncode
FROM tb_bindrecord WHERE user_id IS NULL OR dragoncode IS NULL
"""
