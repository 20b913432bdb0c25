"""Every state that user profiles went through while their patches were applied.

A profile's state after a patch is the latest non-null value of each field. Patches of one
profile are cut into blocks of consecutive sequence numbers, so that a profile with very many
patches is spread over tasks: states are found inside each block, on top of what the blocks before it
leave behind, which is one row for each profile and block. Versions are numbered the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotag.operators.upsert import USER_PROFILE_FIELDS, latest_non_null

# Sequence numbers in a block. As they are unique, no task gets more patches of one profile at once.
BLOCK = 100_000

# Sorts a stored profile before all its patches.
_STORED = -(2**63)


def profile_history(stored: DataFrame, patches: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row for each version of each profile: id, version, from_seq, to_seq and its fields.

    The first version is the stored profile or, without one, the state after the first patch. A patch
    begins a new version if it changes any field but updateTime; null fields change nothing.
    ``from_seq`` is the patch that began the version (null: stored), ``to_seq`` the one that ended it.
    """
    fields = USER_PROFILE_FIELDS
    first = stored.select("id", F.lit(None).cast("long").alias("from_seq"), *fields)
    rows = first.unionByName(patches.select("id", F.col("patch_seq").alias("from_seq"), *fields)).select(
        "*",
        F.greatest(F.floor(F.col("from_seq") / block), F.lit(0)).alias("block"),  # a stored profile is in block 0
        F.coalesce("from_seq", F.lit(_STORED)).alias("seq"),
        F.lit(True).alias("known"),
    )
    kept = (*fields, "known")
    blocks_before = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    left = rows.groupBy("id", "block").agg(*(latest_non_null(f, "seq") for f in kept)).select(
        "id", "block", *(F.last(f, ignorenulls=True).over(blocks_before).alias(f"left_{f}") for f in kept)
    )

    in_block = Window.partitionBy("id", "block").orderBy("seq")
    rows_before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    before = {f: F.coalesce(F.last(f, ignorenulls=True).over(rows_before), f"left_{f}").alias(f"old_{f}") for f in kept}
    changed = (F.col(f).isNotNull() & ~F.col(f).eqNullSafe(F.col(f"old_{f}")) for f in kept if f != "updateTime")
    versions = rows.join(left, ["id", "block"]).select("id", "block", "seq", "from_seq", *kept, *before.values()).where(
        reduce(lambda a, b: a | b, changed)
    ).select("id", "block", "seq", "from_seq", *(F.coalesce(f, f"old_{f}").alias(f) for f in fields))

    by_block = Window.partitionBy("id").orderBy("block")
    numbers = versions.groupBy("id", "block").agg(F.count("*").alias("n"), F.min("from_seq").alias("begin")).select(
        "id", "block", F.coalesce(F.sum("n").over(blocks_before), F.lit(0)).alias("earlier"), F.lead("begin").over(by_block).alias("next")
    )
    return versions.join(numbers, ["id", "block"]).select(
        "id",
        (F.col("earlier") + F.row_number().over(in_block)).cast("int").alias("version"),
        "from_seq",
        F.coalesce(F.lead("from_seq").over(in_block), "next").alias("to_seq"),
        *fields,
    )


def _each(template: str, fields: tuple[str, ...] = USER_PROFILE_FIELDS, between: str = ", ") -> str:
    return between.join(template.format(f=f) for f in fields)


# The same result as DuckDB SQL.
PROFILE_HISTORY_SQL = f"""
WITH changes AS (
  SELECT id, NULL AS seq, {_each("{f}")} FROM dmp_user
  UNION ALL
  SELECT id, patch_seq, {_each("{f}")} FROM dmp_user_patch
), states AS (
  SELECT id, seq, {_each("last_value({f} IGNORE NULLS) OVER so_far AS {f}")} FROM changes
  WINDOW so_far AS (PARTITION BY id ORDER BY seq NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), versions AS (
  SELECT * FROM states
  WINDOW in_order AS (PARTITION BY id ORDER BY seq NULLS FIRST)
  QUALIFY row_number() OVER in_order = 1
    OR {_each("lag({f}) OVER in_order IS DISTINCT FROM {f}", USER_PROFILE_FIELDS[:-1], " OR ")}
)
SELECT id, row_number() OVER in_order AS version, seq AS from_seq, lead(seq) OVER in_order AS to_seq, {_each("{f}")}
FROM versions WINDOW in_order AS (PARTITION BY id ORDER BY seq NULLS FIRST)
"""
