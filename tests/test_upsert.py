"""Patch folding and keyed upserts of the user profile store."""

from __future__ import annotations

from aerotag.operators import upsert
from aerotag.plans import jobs
from aerotag.sources import schemas
from aerotag.sources.snapshots import SnapshotStore
from aerotag.sources.tables import TableFolder
from helpers import rows, tables_dir


def _patches(spark, data):
    full = []
    for seq, pid, fields in data:
        row = {f.name: None for f in schemas.USER_PROFILE_PATCH.fields}
        row.update(patch_seq=seq, id=pid, longTengId=pid.rstrip("*"), **fields)
        full.append(tuple(row[f.name] for f in schemas.USER_PROFILE_PATCH.fields))
    return spark.createDataFrame(full, schemas.USER_PROFILE_PATCH)


def _profiles(spark, data):
    full = []
    for pid, fields in data:
        row = {f.name: None for f in schemas.USER_PROFILE.fields}
        row.update(id=pid, longTengId=pid.rstrip("*"), **fields)
        full.append(tuple(row[f.name] for f in schemas.USER_PROFILE.fields))
    return spark.createDataFrame(full, schemas.USER_PROFILE)


def test_later_non_null_wins_and_nulls_never_erase(spark):
    patches = _patches(
        spark,
        [
            (1, "7*", {"cipUsage": "a", "cardType": ["x", "y"]}),
            (3, "7*", {"cipUsage": None, "cardType": []}),
            (2, "7*", {"cipUsage": "b", "updateTime": "t2"}),
            (4, "8*", {}),
        ],
    )
    got = {r.id: r.asDict() for r in upsert.collapse_patches(patches, fields=upsert.USER_PROFILE_FIELDS).collect()}
    assert got["7*"]["cipUsage"] == "b"
    assert got["7*"]["cardType"] == []
    assert got["7*"]["updateTime"] == "t2"
    assert got["8*"]["cardType"] is None and got["8*"]["longTengId"] == "8"


def test_upsert_overwrites_inserts_and_keeps(spark):
    stored = _profiles(spark, [("7*", {"cardType": ["a", "b"], "cipUsage": "x"}), ("9*", {"vvipUsage": "v"})])
    patches = _patches(spark, [(1, "7*", {"cardType": ["c"]}), (2, "8*", {"parkingUsage": "p"})])
    got = {r.id: r.asDict() for r in upsert.upsert_user_profiles(stored, patches).collect()}
    assert got["7*"]["cardType"] == ["c"] and got["7*"]["cipUsage"] == "x"
    assert got["8*"]["parkingUsage"] == "p" and got["8*"]["cardType"] is None
    assert got["9*"]["vvipUsage"] == "v"


def test_upsert_is_idempotent(spark):
    stored = _profiles(spark, [("7*", {"cardType": ["a"], "cipUsage": "x"}), ("9*", {})])
    patches = _patches(spark, [(1, "7*", {"cardType": []}), (2, "7*", {"cipUsage": "y"}), (3, "5*", {"limousineUsage": "l"})])
    once = upsert.upsert_user_profiles(stored, patches)
    twice = upsert.upsert_user_profiles(once, patches)
    assert rows(once) == rows(twice)


def test_tag_upserts_into_both_stores(spark):
    from aerotag.plans.profile_builds import upsert_average_spend, upsert_card_tier_lists, upsert_user_tags

    stored = _profiles(spark, [("7*", {"cardType": ["a"], "updateTime": "old"})])
    tags = spark.createDataFrame([("7*", "7", ["b"], None), ("8*", "8", ["c"], None)], "id string, longTengId string, cardType array<string>, updateTime string")
    got = {r.id: (r.cardType, r.updateTime) for r in upsert_user_tags(stored, tags).collect()}
    assert got == {"7*": (["b"], "old"), "8*": (["c"], None)}

    service = spark.createDataFrame(
        [("111", "1", "11", 5.0, None, None), ("7", "7", None, None, None, ["x"])], schemas.SERVICE_PROFILE
    )
    lists = spark.createDataFrame([("7", "7", ["y", "y"])], "id string, userId string, cardType array<string>")
    spend = spark.createDataFrame([("111", "11", "1", 9.0), ("111", "1", "11", 6.0)], "id string, userId string, restaurantCode string, averageOrderAmount float")
    after = rows(upsert_average_spend(upsert_card_tier_lists(service, lists), spend))
    assert after == sorted(
        [("111", "1", "11", 6.0, None, None), ("111", "11", "1", 9.0, None, None), ("7", "7", None, None, None, ("y", "y"))],
        key=repr,
    )


def test_pending_and_day_patches_in_one_pass_equal_two_upserts(spark):
    import os

    from aerotag.operators import cards, usage
    from aerotag.plans import jobs
    from aerotag.plans.profile_builds import dmp_user_profile_build
    from aerotag.sources.tables import TableFolder

    t = TableFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    b, c, i, o = t.bindings(), t.cards(), t.issuers(), t.orders()
    one_pass = dmp_user_profile_build(t.user_profiles(), b, c, i, o, jobs.RUN_DATE, "T", pending=t.user_profile_patches())
    first = upsert.upsert_user_profiles(t.user_profiles(), t.user_profile_patches())
    day = upsert.as_patches(
        cards.card_tiers(b, c, i, "T", cards.without_band_split_card()), usage.usage_tiers(o, jobs.RUN_DATE, "T")
    )
    two_steps = upsert.upsert_user_profiles(first, day)
    assert rows(one_pass) == rows(two_steps)


def test_tag_jobs_upsert_into_their_store(spark):
    folder = tables_dir("sf0.001")
    stored = TableFolder(spark, folder)

    def store(job, name):
        return SnapshotStore(spark, f"{jobs.work_dir(spark, folder, job)}/{name}", schemas.TABLES[name], name).read(jobs.RUN_DATE)

    tag = jobs.card_tiers(spark, folder)
    after = store("card_tiers", "dmp_user")
    assert after.join(tag, ["id", "cardType", "updateTime"], "left_semi").count() == tag.count()
    # Fields that the tag does not have stay as they were, and so do users without a tag.
    kept = ["id", "limousineUsage", "parkingUsage"]
    before = stored.user_profiles()
    assert rows(after.join(before, "id", "left_semi").select(kept)) == rows(before.select(kept))
    assert rows(after.join(tag, "id", "left_anti")) == rows(before.join(tag, "id", "left_anti"))

    tag = jobs.average_order_amount(spark, folder)
    after = store("average_order_amount", "cip_user")
    assert after.join(tag, ["id", "userId", "restaurantCode", "averageOrderAmount"], "left_semi").count() == tag.count()
    assert after.where("limousineUsageNum is not null").count() == stored.service_profiles().where("limousineUsageNum is not null").count()
