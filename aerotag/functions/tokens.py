"""Splitting text lines into word tokens on single ASCII spaces.

Tokens are the pieces between U+0020 spaces. Tabs, ideographic spaces and other
white space stay inside tokens, case and punctuation are kept. Leading and
interior empty pieces are tokens, trailing empty pieces are dropped; an empty
line is one empty token and a line of only spaces has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(value: Column | str = "value") -> Column:
    """ARRAY<STRING> of the tokens of a line, as a built-in expression.

    Spark's ``rtrim`` removes trailing U+0020 only, which is exactly the set of
    trailing empty pieces to drop; ``split`` then keeps leading and interior ones.
    """
    line = F.col(value) if isinstance(value, str) else value
    stripped = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )
