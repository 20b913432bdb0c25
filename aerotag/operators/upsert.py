"""Keyed upserts of sparse patches into profile stores.

A patch sets some fields of one document and leaves the rest null, meaning
"keep the stored value". Upserting folds all pending patches of a key into one
(the latest non-null value of each field wins) and then merges that with the
stored document: non-null patch fields overwrite, arrays are replaced whole,
new keys are inserted, untouched documents are unchanged.

Plan shape: the fold is one ``groupBy(key)`` of ``max_by`` aggregates, which
combine partially before the shuffle, so a key with very many patches moves at
most one row per task. The merge is a full outer join of two inputs that are
each unique per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotag.sources import schemas

USER_PROFILE_FIELDS = tuple(f.name for f in schemas.USER_PROFILE.fields if f.name != "id")


def latest_non_null(field: str, seq: str) -> Column:
    """The value of ``field`` from the row with the highest ``seq`` where it is non-null."""
    return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), F.col(seq))).alias(field)


def collapse_patches(patches: DataFrame, key: str = "id", seq: str = "patch_seq", fields: Sequence[str] | None = None) -> DataFrame:
    """One patch per key: each field from the latest patch that sets it (null if none does).

    An empty array is a value, not null; a later null never erases an earlier value.
    """
    if fields is None:
        fields = [c for c in patches.columns if c not in (key, seq)]
    return patches.groupBy(key).agg(*[latest_non_null(f, seq) for f in fields])


def merge_patch(
    stored: DataFrame, patch: DataFrame, key: str | Sequence[str], fields: Sequence[str], unless: str | None = None
) -> DataFrame:
    """Full outer merge of ``patch`` (unique per key) into ``stored``: patch wins where non-null.

    Stored rows that have a value in the field ``unless`` match no patch and stay as they are.
    Output columns are the key column(s) followed by ``fields``.
    """
    keys_ = [key] if isinstance(key, str) else list(key)
    s = stored.select(*keys_, *[F.col(f).alias(f"__s_{f}") for f in fields])
    p = patch.select(*keys_, *[F.col(f).alias(f"__p_{f}") for f in fields if f in patch.columns])
    if unless is None:
        joined = s.join(p, keys_, "full_outer")
    else:
        p = p.withColumnsRenamed({k: f"__p_{k}" for k in keys_})
        same = [F.col(k) == F.col(f"__p_{k}") for k in keys_] + [F.col(f"__s_{unless}").isNull()]
        joined = s.join(p, same, "full_outer").withColumns({k: F.coalesce(k, f"__p_{k}") for k in keys_})
    out = []
    for f in fields:
        if f in patch.columns:
            out.append(F.coalesce(F.col(f"__p_{f}"), F.col(f"__s_{f}")).alias(f))
        else:
            out.append(F.col(f"__s_{f}").alias(f))
    return joined.select(*keys_, *out)


def upsert_user_profiles(stored: DataFrame, patches: DataFrame, seq: str = "patch_seq") -> DataFrame:
    """Apply pending user profile patches (ordered by ``seq``) to the stored profiles."""
    collapsed = collapse_patches(patches, "id", seq, USER_PROFILE_FIELDS)
    return merge_patch(stored, collapsed, "id", USER_PROFILE_FIELDS)


def as_patches(*frames: DataFrame, schema=schemas.USER_PROFILE, seq: str = "patch_seq") -> DataFrame:
    """Stack patch frames, in order, as one patch table: missing fields null, later frames win.

    The order column is (frame position, the frame's own ``seq`` if it has one),
    so pending patches keep their arrival order and the day's tags come after
    them, all folded in one pass.
    """
    stacked = None
    for i, frame in enumerate(frames):
        cols = [
            (F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
        inner = F.col(seq).cast("bigint") if seq in frame.columns else F.lit(0).cast("bigint")
        order = F.struct(F.lit(i).cast("int").alias("stage"), inner.alias("seq"))
        part = frame.select(order.alias(seq), *cols)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


# The same results as DuckDB SQL.
_FIELDS_SQL = ("longTengId", "limousineUsage", "restaurantUsage", "parkingUsage", "vvipUsage", "cipUsage", "cardType", "updateTime")

PATCH_COLLAPSE_SQL = (
    "SELECT id, "
    + ", ".join(f"arg_max({f}, patch_seq) FILTER (WHERE {f} IS NOT NULL) AS {f}" for f in _FIELDS_SQL)
    + " FROM dmp_user_patch GROUP BY id"
)

PROFILE_UPSERT_SQL = (
    "WITH p AS (" + PATCH_COLLAPSE_SQL + ") SELECT coalesce(p.id, s.id) AS id, "
    + ", ".join(f"coalesce(p.{f}, s.{f}) AS {f}" for f in _FIELDS_SQL)
    + " FROM dmp_user s FULL OUTER JOIN p ON s.id = p.id"
)
