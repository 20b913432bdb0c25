"""Usage tag rules: which order type feeds which profile field, and its labels.

A user's count of recent orders of one product type becomes a "high use" label
from the product's threshold up, and a "normal use" label from one order up.
The "never uses" label is written only by the fill-never variant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Product:
    order_type: str  # exact order_type text
    field: str  # profile field
    short: str  # column name in the count pivot
    high_from: int
    high: str
    normal: str
    never: str


# The five tagged products (order type, field, high-use threshold, labels).
PRODUCTS = (
    Product("3", "limousineUsage", "limousine", 3, "礼宾车高使用率", "礼宾车一般使用率", "从不使用礼宾车"),
    Product("10", "restaurantUsage", "restaurant", 5, "机场餐厅高使用率", "机场餐厅一般使用率", "从不使用机场餐厅"),
    Product("11", "parkingUsage", "parking", 3, "代客泊车高使用率", "代客泊车一般使用率", "从不使用代客泊车"),
    Product("4", "vvipUsage", "vvip", 3, "要客通高使用率", "要客通一般使用率", "从不使用要客通"),
    Product("7", "cipUsage", "cip", 3, "CIP高使用率", "CIP一般使用率", "从不使用CIP"),
)

# Order type of the limousine product, counted by the daily counter.
LIMOUSINE_ORDER_TYPE = "3"


def usage_label(product: Product, count: Column, fill_never: bool = False) -> Column:
    """Label for a count of recent orders; null for zero or null unless ``fill_never``."""
    label = F.when(count >= product.high_from, F.lit(product.high)).when(count >= 1, F.lit(product.normal))
    if fill_never:
        label = label.otherwise(F.lit(product.never))
    return label
