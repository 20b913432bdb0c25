"""Card membership tier rules as data, compiled to one Column expression.

A card's tier depends on its issuer's name, the member class, whether the card
code carries the infinite-card prefix, and the card's balance type. Names and
classes are matched exactly: no trimming, case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels written into profiles.
PLATINUM_LEVEL = "铂金级"  # platinum level
BLACK_DIAMOND_LEVEL = "黑钻级"  # black diamond level
GOLD_LEVEL = "黄金级"  # gold level
DIAMOND_LEVEL = "钻石级"  # diamond level
FALLBACK = "非VIP及其他"  # non-VIP and other: every unmatched case
MAJOR_PLATINUM = "大白金"  # major platinum
INFINITE_CARD = "无限卡"  # infinite card
MINOR_PLATINUM = "小白金"  # minor platinum
TOP_CARD = "顶级卡"  # top card
DIAMOND_CARD = "钻石卡"  # diamond card

# Every label the rules can produce.
TIER_LABELS = (
    PLATINUM_LEVEL,
    BLACK_DIAMOND_LEVEL,
    GOLD_LEVEL,
    DIAMOND_LEVEL,
    FALLBACK,
    MAJOR_PLATINUM,
    INFINITE_CARD,
    MINOR_PLATINUM,
    TOP_CARD,
    DIAMOND_CARD,
)

# Member class used when the issuer row has none ("none").
MISSING_CLASS = "无"

# Ping An programmes: the tier follows the member class.
PINGAN_ISSUERS = ("中国平安VIP俱乐部", "平安VIP")
PINGAN_CLASS_TIERS = {
    "铂金": PLATINUM_LEVEL,
    "黑钻": BLACK_DIAMOND_LEVEL,
    "黄金": GOLD_LEVEL,
    "钻石": DIAMOND_LEVEL,
}

# China Guangfa Bank card centre: the tier follows one special class and the card code prefix.
GUANGFA_ISSUER = "广发银行信用卡中心"
GUANGFA_SPECIAL_CLASS = "臻尚白金卡"
INFINITE_CODE_PREFIX = "8908102"

# China CITIC Bank card centres: the tier follows the balance type.
CITIC_ISSUERS = ("中信银行信用卡中心", "信用卡中心2012")
CITIC_BALANCE_TIERS = {0: MAJOR_PLATINUM, 2: INFINITE_CARD}

# Programmes whose every card is major platinum (their parentheses are full-width).
MAJOR_PLATINUM_ISSUERS = (
    "上海农商银行",
    "中国光大银行信用卡中心",
    "中国银行",
    "交通银行太平洋白金信用卡",
    "交通银行太平洋白金信用卡-新增会籍",
    "交行原供应商转换会籍",
    "交行线上对接无限制点卡",
    "交行线上对接点卡",
    "交通银行太平洋白金信用卡-新增会籍（交行呼转开卡）",
    "世界白金鑫卡",
    "上海农商行白金商务卡",
    "光大白金卡",
    "光大二期客户",
    "光大一期换卡",
    "光大银行",
    "三年白金卡",
    "五年5点卡",
    "五年8点卡",
    "五年白金卡",
    "阳光存贷合一白金卡",
    "光大白金卡（电子）",
    "中银白金卡",
)

# Programmes with a fixed tier of their own.
TOP_CARD_ISSUERS = ("长城美运卡",)
DIAMOND_CARD_ISSUERS = ("阳光存贷合一尊尚卡", "致尚卡")


def _lookup(key: Column, table: dict, default: str) -> Column:
    expr = None
    for value, label in table.items():
        expr = F.when(key == F.lit(value), F.lit(label)) if expr is None else expr.when(key == F.lit(value), F.lit(label))
    return expr.otherwise(F.lit(default))


def card_tier(
    agentname: Column | str = "agentname",
    guestclassname: Column | str = "guestclassname",
    dragoncode: Column | str = "dragoncode",
    balancetype: Column | str = "balancetype",
) -> Column:
    """The tier of one card held through one issuer row, as a built-in expression.

    Inputs are expected non-null except the member class, which defaults to
    MISSING_CLASS (so "class is not the special class" holds for a null class).
    A code shorter than the prefix simply has no prefix.
    """
    name = F.col(agentname) if isinstance(agentname, str) else agentname
    cls = F.coalesce(F.col(guestclassname) if isinstance(guestclassname, str) else guestclassname, F.lit(MISSING_CLASS))
    code = F.col(dragoncode) if isinstance(dragoncode, str) else dragoncode
    balance = F.col(balancetype) if isinstance(balancetype, str) else balancetype
    prefixed = F.coalesce(code.startswith(INFINITE_CODE_PREFIX), F.lit(False))
    special = cls == F.lit(GUANGFA_SPECIAL_CLASS)
    guangfa = (
        F.when(~special & prefixed, F.lit(INFINITE_CARD))
        .when(~special, F.lit(MAJOR_PLATINUM))
        .when(prefixed, F.lit(FALLBACK))
        .otherwise(F.lit(MINOR_PLATINUM))
    )
    return (
        F.when(name.isin(*PINGAN_ISSUERS), _lookup(cls, PINGAN_CLASS_TIERS, FALLBACK))
        .when(name == F.lit(GUANGFA_ISSUER), guangfa)
        .when(name.isin(*CITIC_ISSUERS), _lookup(balance, CITIC_BALANCE_TIERS, FALLBACK))
        .when(name.isin(*MAJOR_PLATINUM_ISSUERS), F.lit(MAJOR_PLATINUM))
        .when(name.isin(*TOP_CARD_ISSUERS), F.lit(TOP_CARD))
        .when(name.isin(*DIAMOND_CARD_ISSUERS), F.lit(DIAMOND_CARD))
        .otherwise(F.lit(FALLBACK))
    )
