"""Batch word counts over text lines.

Lines are tokenised with a built-in expression (``aerotag.functions.tokens``),
exploded, and counted with ``groupBy(word)``; the count aggregates partially
before its shuffle, so a very frequent word (or the empty word) costs one row
per task rather than one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotag.functions.tokens import split_tokens

REPORT_SEPARATOR = " : "


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: line_id, 0-based position in the line, token."""
    return lines.select("line_id", F.posexplode(split_tokens("value")).alias("pos", "token"))


def tokens(lines: DataFrame) -> DataFrame:
    """The tokens of every line (any line schema with a ``value`` column) as ``word``."""
    return lines.select(F.explode(split_tokens("value")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token over all lines; words compared exactly."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def report_lines(counts: DataFrame) -> DataFrame:
    """Word counts (word, count) as report lines 'word : n'."""
    return counts.select(F.concat(F.col("word"), F.lit(REPORT_SEPARATOR), F.col("count").cast("string")).alias("value"))


def word_count_lines(lines: DataFrame) -> DataFrame:
    """The word count as report lines 'word : n'."""
    return report_lines(word_count(lines))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as a ``value`` column (each file split across tasks)."""
    return spark.read.text(path)


def write_report(report: DataFrame, path: str) -> None:
    """Write report lines to ``path`` (a new folder), one text file per task, in parallel."""
    report.write.text(path)


# The same results as DuckDB SQL. Tokens: split on ' ' after dropping trailing spaces;
# an empty line is one empty token, a line of spaces none.
_TOKENS_SQL = """
SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END AS toks
FROM text_lines
"""

LINE_TOKENS_SQL = f"""
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM ({_TOKENS_SQL}) t, range(1, len(toks) + 1) r(i)
"""

WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS count FROM ({LINE_TOKENS_SQL}) x GROUP BY token"

WORD_COUNT_LINES_SQL = f"SELECT word || ' : ' || CAST(count AS VARCHAR) AS value FROM ({WORD_COUNT_SQL}) w"
