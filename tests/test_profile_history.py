"""Versions of user profiles, on patches written by hand and on whole tables."""

from __future__ import annotations

import pytest

from aerotag.operators import history, upsert
from aerotag.sources import schemas
from aerotag.sources.tables import TableFolder
from helpers import assert_same_rows, rows, tables_dir


def patch(seq, id, user=None, cip=None, tiers=None, updated=None):
    return seq, id, user, None, None, None, None, cip, tiers, updated


@pytest.mark.parametrize("block", [1, 3, history.BLOCK])
def test_only_changes_begin_versions(spark, block):
    """However the patches are cut into blocks."""
    stored = spark.createDataFrame([patch(0, "1*", "1", "high", None, "t0")[1:], patch(0, "2*")[1:]], schemas.USER_PROFILE)
    patches = spark.createDataFrame([
        patch(1, "1*", "1", None, None, "t1"),  # a new time alone
        patch(2, "1*", None, None, ["a", "b"]),
        patch(5, "1*", "1", "high", ["a", "b"], "t5"),  # nothing new
        patch(7, "1*", None, "low"),
        patch(8, "1*", None, None, ["b", "a"]),  # in another order
        patch(4, "3*"), patch(6, "3*", None, None, []), patch(9, "3*", "3"),
    ], schemas.USER_PROFILE_PATCH)
    found = history.profile_history(stored, patches, block).select("id", "version", "from_seq", "to_seq", "longTengId", "cipUsage", "cardType", "updateTime")
    assert rows(found) == sorted([
        ("1*", 1, None, 2, "1", "high", None, "t0"),
        ("1*", 2, 2, 7, "1", "high", ("a", "b"), "t1"),
        ("1*", 3, 7, 8, "1", "low", ("a", "b"), "t5"),
        ("1*", 4, 8, None, "1", "low", ("b", "a"), "t5"),
        ("2*", 1, None, None, None, None, None, None),
        ("3*", 1, 4, 6, None, None, None, None),
        ("3*", 2, 6, 9, None, None, (), None),
        ("3*", 3, 9, None, "3", None, (), None),
    ], key=repr)
    assert history.profile_history(stored.limit(0), patches.limit(0), block).count() == 0


def test_small_blocks_change_nothing_and_the_last_version_is_the_upserted_profile(spark):
    t = TableFolder(spark, tables_dir("sf0.001"))
    found = history.profile_history(t.user_profiles(), t.user_profile_patches(), block=7).cache()
    assert_same_rows(found, history.PROFILE_HISTORY_SQL, tables_dir("sf0.001"))
    last = found.where("to_seq is null").drop("version", "from_seq", "to_seq", "updateTime")
    assert rows(last) == rows(upsert.upsert_user_profiles(t.user_profiles(), t.user_profile_patches()).drop("updateTime"))
