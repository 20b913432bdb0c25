"""The store in buckets: what an update writes, and what each date reads as."""

from __future__ import annotations

import pytest

from aerotag.operators import upsert
from aerotag.sources import schemas
from aerotag.sources.buckets import BucketStore
from aerotag.sources.tables import TableFolder
from helpers import assert_same_rows, rows, tables_dir


def patches(spark, *changes):
    return spark.createDataFrame([(i, id, id[:-1], None, None, None, None, cip, None, None) for i, (id, cip) in enumerate(changes)], schemas.USER_PROFILE_PATCH)


def test_a_patch_rewrites_one_bucket(spark, scratch):
    t = TableFolder(spark, tables_dir("sf0.001"))
    initial = t.user_profiles()
    store = BucketStore(spark, scratch, schemas.USER_PROFILE, buckets=8)
    assert store.update("2025-03-01", initial, t.user_profile_patches(), upsert.upsert_user_profiles) == list(range(8))
    assert_same_rows(store.read("2025-03-01"), upsert.PROFILE_UPSERT_SQL, tables_dir("sf0.001"))
    first, before = rows(store.read("2025-03-01")), store.folders("2025-03-01")

    # Another number of buckets is asked for, but the store keeps its own.
    store = BucketStore(spark, scratch, schemas.USER_PROFILE, buckets=3)
    one = patches(spark, (initial.first().id, "high"), (initial.first().id, "low"))
    written = store.update("2025-03-02", initial, one, upsert.upsert_user_profiles)
    after = store.folders("2025-03-02")
    assert len(written) == 1 and [b for b in before if before[b] != after[b]] == written
    assert rows(store.read("2025-03-01")) == first
    assert rows(store.read("2025-03-02")) == rows(upsert.upsert_user_profiles(store.read("2025-03-01"), one))

    # A rerun of the date starts from the date before; its earlier result does not count.
    store.update("2025-03-02", initial, patches(spark, ("new*", "high")), upsert.upsert_user_profiles)
    again = rows(store.read("2025-03-02"))
    assert len(again) == len(first) + 1 and set(first) < set(again)


def test_updates_without_changes_and_empty_stores(spark, scratch):
    none, empty = patches(spark), spark.createDataFrame([], schemas.USER_PROFILE)
    store = BucketStore(spark, scratch, schemas.USER_PROFILE, buckets=4)
    with pytest.raises(FileNotFoundError):
        store.read("2025-03-01")
    assert store.update("2025-03-01", empty, none, upsert.upsert_user_profiles) == []
    assert store.read("2025-03-01").count() == 0
    assert len(store.update("2025-03-02", empty, patches(spark, ("1*", "high")), upsert.upsert_user_profiles)) == 1
    assert store.update("2025-03-03", empty, none, upsert.upsert_user_profiles) == []
    assert [r.cipUsage for r in store.read("2025-03-03").collect()] == ["high"]
