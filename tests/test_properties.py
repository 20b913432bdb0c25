"""Column functions against plain-Python models, on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerotag.functions.dates import day_span
from aerotag.functions.tokens import split_tokens


def tokens_model(line: str) -> list[str]:
    """Pieces between single spaces; trailing empty pieces dropped; '' is one empty token."""
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def span_model(start: str, end: str) -> int | None:
    def parse(s: str):
        if len(s) != 8 or not s.isascii() or not s.isdigit():
            return None
        try:
            return dt.datetime.strptime(s, "%Y%m%d").date()
        except ValueError:
            return None

    a, b = parse(start), parse(end)
    return None if a is None or b is None else (b - a).days


LINES = st.lists(st.text(alphabet=["a", "B", " ", "\t", "　", ",", "é"], max_size=12), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None)
@given(LINES)
def test_tokens_match_the_model(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r.i: r.t for r in df.select("i", split_tokens("value").alias("t")).collect()}
    assert [got[i] for i in range(len(lines))] == [tokens_model(v) for v in lines]


DATES = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2200, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    # Eight digits; year 0000 is left out because Python dates start at year 1.
    st.from_regex(r"\A[1-9][0-9]{7}\Z"),
    st.text(alphabet="0123456789o-", min_size=0, max_size=10).filter(lambda s: not s.startswith("0000")),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(DATES, DATES), min_size=1, max_size=60))
def test_day_span_matches_the_model(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, s string, e string")
    got = {r.i: r.d for r in df.select("i", day_span(F.col("s"), F.col("e")).alias("d")).collect()}
    assert [got[i] for i in range(len(pairs))] == [span_model(a, b) for a, b in pairs]
