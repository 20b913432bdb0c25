"""Document keys of the two profile stores.

User profile documents and limousine counters are keyed "<user id>*"; service
card tier lists by the bare user id; average spend documents by the user id
followed directly by the product code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROFILE_SUFFIX = "*"


def user_text(user_id: Column | str = "user_id") -> Column:
    """The user id in decimal."""
    col = F.col(user_id) if isinstance(user_id, str) else user_id
    return col.cast("string")


def profile_id(user_id: Column | str = "user_id") -> Column:
    """``<user id>*``: the key of user profiles and of limousine counters."""
    return F.concat(user_text(user_id), F.lit(PROFILE_SUFFIX))


def profile_user(profile: Column | str = "id") -> Column:
    """The user id in decimal, cut out of a ``<user id>*`` key."""
    return F.substring_index(profile, PROFILE_SUFFIX, 1)
