"""Declared schemas of the source tables and of the two profile stores.

Jobs read their inputs against these schemas instead of trusting whatever a
source happens to infer, so a changed column type fails loudly at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Issuer or card programme; a small dimension table.
ISSUERS = _struct(("agentid", _L), ("agentname", _S), ("guestclassname", _S))

# Member card.
CARDS = _struct(
    ("dragoncardid", _L),
    ("agentid", _L),
    ("dragoncode", _S),
    ("balancetype", _I),
    ("createtime", _TS),
)

# A user bound to a card code.
BINDINGS = _struct(("id", _L), ("user_id", _L), ("dragoncode", _S), ("createtime", _TS))

# Service order.
ORDERS = _struct(
    ("id", _L),
    ("order_no", _S),
    ("user_id", _L),
    ("order_type", _S),
    ("cdate", _TS),
    ("actual_amount", T.DoubleType()),
    ("order_status", _I),
    ("remark", _S),
)

# A product line of an order.
ORDER_DETAILS = _struct(
    ("id", _L),
    ("order_no", _S),
    ("pro_code", _S),
    ("quantity", _I),
    ("create_time", _TS),
)

# Lines of text files, also read as a stream.
TEXT_LINES = _struct(("line_id", _L), ("source", _S), ("received_at", _TS), ("value", _S))

# Lines received from a socket, numbered by the second they arrived in.
SOCKET_LINES = _struct(("line_id", _L), ("batch_id", _L), ("value", _S))

# A note that two user ids belong to the same person.
USER_LINKS = _struct(("id", _L), ("user_id", _L), ("same_user_id", _L), ("createtime", _TS))

# User profile document store, one document per id ("<user id>*").
USER_PROFILE = _struct(
    ("id", _S),
    ("longTengId", _S),
    ("limousineUsage", _S),
    ("restaurantUsage", _S),
    ("parkingUsage", _S),
    ("vvipUsage", _S),
    ("cipUsage", _S),
    ("cardType", T.ArrayType(_S)),
    ("updateTime", _S),
)

# Pending sparse patches of the user profile store, in arrival order.
USER_PROFILE_PATCH = T.StructType([T.StructField("patch_seq", _L, True)] + USER_PROFILE.fields)

# Service document store: card tier lists, per-product average spend and the
# limousine counter share one keyspace.
SERVICE_PROFILE = _struct(
    ("id", _S),
    ("userId", _S),
    ("restaurantCode", _S),
    ("averageOrderAmount", T.FloatType()),
    ("limousineUsageNum", _L),
    ("cardType", T.ArrayType(_S)),
)

# Table name -> declared schema, for readers that load a folder of tables.
TABLES: dict[str, T.StructType] = {
    "tblagentinfo": ISSUERS,
    "tbldragoncard": CARDS,
    "tb_bindrecord": BINDINGS,
    "tb_order": ORDERS,
    "tb_order_cip": ORDER_DETAILS,
    "text_lines": TEXT_LINES,
    "socket_lines": SOCKET_LINES,
    "tb_user_link": USER_LINKS,
    "dmp_user": USER_PROFILE,
    "cip_user": SERVICE_PROFILE,
    "dmp_user_patch": USER_PROFILE_PATCH,
}

USAGE_FIELDS = ("limousineUsage", "restaurantUsage", "parkingUsage", "vvipUsage", "cipUsage")
