"""Identity clusters against a brute-force union-find, and the resumable daily run."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from aerotag.operators import merge
from aerotag.sources import schemas
from aerotag.sources.snapshots import SnapshotStore
from aerotag.plans import daily
from aerotag.sources import schemas
from aerotag.sources.tables import TableFolder
from helpers import rows, tables_dir

T = dt.datetime


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, code in edges:
        parent[find(("u", user))] = find(("c", code))
    groups = {}
    for user, _ in edges:
        groups.setdefault(find(("u", user)), set()).add(user)
    return [frozenset(g) for g in groups.values()]


def _cards_for(spark, codes):
    return spark.createDataFrame([(100 + i, 5, c, 1, None) for i, c in enumerate(codes)], schemas.CARDS)


def test_identity_clusters_match_brute_force(spark, scratch):
    # A chain 1-A-2-B-3, a pair 4-C-5, a loner 6, a user with a null code;
    # code E is held by two cards and code F by none, so neither links anyone.
    bindings = [
        (1, 1, "A", T(2020, 1, 1)),
        (2, 2, "A", T(2021, 1, 1)),
        (3, 2, "B", T(2019, 1, 1)),
        (4, 3, "B", T(2018, 1, 1)),
        (5, 4, "C", T(2022, 1, 1)),
        (6, 5, "C", T(2022, 1, 1)),
        (7, 6, "D", T(2023, 1, 1)),
        (8, 7, None, T(2023, 1, 1)),
        (9, None, "A", T(2024, 1, 1)),
        (10, 8, "E", T(2024, 1, 1)),
        (11, 9, "E", T(2024, 1, 1)),
        (12, 10, "F", T(2024, 1, 1)),
        (13, 11, "F", T(2024, 1, 1)),
    ]
    df = spark.createDataFrame(bindings, schemas.BINDINGS)
    card_table = _cards_for(spark, ["A", "B", "C", "D", "E", "E"])
    got = {r.user_id: r.primary_user_id for r in merge.identity_clusters(df, card_table, scratch).collect()}
    identifying = {"A", "B", "C", "D"}
    expected = _union_find([(u, c) for _, u, c, _ in bindings if u is not None and c in identifying])
    clusters = {}
    for user, primary in got.items():
        clusters.setdefault(primary, set()).add(user)
    assert sorted(map(sorted, clusters.values())) == sorted(map(sorted, expected))
    # The primary id is the one that bound a card most recently (ties: larger id).
    assert got[1] == 2 and got[4] == 5 and got[6] == 6
    assert not {8, 9, 10, 11} & set(got)


def test_merged_profiles(spark, scratch):
    bindings = spark.createDataFrame([(1, 1, "A", T(2020, 1, 1)), (2, 2, "A", T(2021, 1, 1))], schemas.BINDINGS)
    identities = merge.identity_clusters(bindings, _cards_for(spark, ["A"]), scratch)
    profiles = spark.createDataFrame(
        [
            ("1*", "1", "l1", None, None, None, "c1", ["大白金"], "2025-03-19T00:00:00.000+08:00"),
            ("2*", "2", None, None, None, None, "c2", ["黑钻级"], "2025-03-18T00:00:00.000Z"),
            ("3*", "3", None, None, None, None, None, None, None),
        ],
        schemas.USER_PROFILE,
    )
    got = {r.id: r.asDict() for r in merge.merge_user_profiles(profiles, identities).collect()}
    assert set(got) == {"2*", "3*"}
    assert got["2*"]["limousineUsage"] == "l1" and got["2*"]["cipUsage"] == "c1"
    assert got["2*"]["cardType"] == ["大白金", "黑钻级"] and got["2*"]["mergedProfiles"] == 2
    assert got["3*"]["cardType"] is None and got["3*"]["mergedProfiles"] == 1


def test_daily_run_resumes_and_is_stable(spark, scratch):
    tables = TableFolder(spark, tables_dir("sf0.001"))
    day = dt.date(2025, 3, 20)
    first = daily.daily_profile_run(tables, scratch, day, "T")
    assert len(first.written) == 6 and not first.skipped
    users = rows(daily.user_store(tables, scratch).read(day))
    services = rows(daily.service_store(tables, scratch).read(day))
    # Simulate a failure of the last step: its attempt loses the commit marker.
    os.remove(os.path.join(first.service_store, "_SUCCESS"))
    second = daily.daily_profile_run(tables, scratch, day, "T")
    assert len(second.written) == 1 and len(second.skipped) == 5
    assert second.written[0] == second.service_store != first.service_store
    third = daily.daily_profile_run(tables, scratch, day, "T")
    assert third.written == [] and len(third.skipped) == 6
    assert rows(daily.user_store(tables, scratch).read(day)) == users
    assert rows(daily.service_store(tables, scratch).read(day)) == services


def test_counters_of_one_person_are_summed(spark, scratch):
    bindings = spark.createDataFrame([(1, 1, "A", T(2020, 1, 1)), (2, 2, "A", T(2021, 1, 1))], schemas.BINDINGS)
    identities = merge.identity_clusters(bindings, _cards_for(spark, ["A"]), scratch)
    docs = spark.createDataFrame(
        [("1*", "1", None, None, 3, None), ("2*", "2", None, None, None, None), ("1", "1", None, None, None, ["x"]), ("9*", "9", None, None, 4, None)],
        schemas.SERVICE_PROFILE,
    )
    got = rows(merge.merge_service_counters(docs, identities))
    assert got == sorted([("2*", "2", None, None, 3, None), ("9*", "9", None, None, 4, None), ("1", "1", None, None, None, ("x",))], key=repr)


def test_command_line_daily_run(spark, scratch):
    from aerotag.__main__ import main

    assert main(["daily", "--tables", tables_dir("sf0.001"), "--root", scratch, "--as-of", "2025-03-20", "--stamp", "T"]) == 0
    tables = TableFolder(spark, tables_dir("sf0.001"))
    assert daily.user_store(tables, scratch).is_complete(dt.date(2025, 3, 20))


def test_command_line_single_job(spark, scratch):
    from aerotag.__main__ import catalogue_jobs, main

    assert {"card_tiers", "usage_tiers", "word_count", "daily_profile_run"} <= set(catalogue_jobs())
    out = os.path.join(scratch, "tiers")
    assert main(["job", "usage_tiers", "--tables", tables_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns[:2] == ["id", "longTengId"]


def test_daily_run_matches_the_composed_sql(spark, scratch):
    from aerotag.plans import jobs, profile_builds
    from helpers import assert_same_rows

    folder = tables_dir("odd")
    tables = TableFolder(spark, folder)
    report = daily.daily_profile_run(tables, scratch, jobs.RUN_DATE, jobs.RUN_STAMP)
    recent = dict(first_day=(jobs.RUN_DATE - dt.timedelta(days=180)).isoformat(), updated_at=jobs.RUN_STAMP)
    yesterday = (jobs.RUN_DATE - dt.timedelta(days=1)).isoformat()
    # The first run folds the pending patches into the stored profiles before the day's tags.
    users_sql = daily.FIRST_RUN_USER_STORE_SQL.format(**recent)
    assert "dmp_user_patch" in users_sql
    assert_same_rows(spark.read.parquet(report.user_store), users_sql, folder)
    services_sql = profile_builds.CIP_PROFILE_BUILD_SQL.format(first_day=yesterday, last_day=yesterday)
    assert_same_rows(spark.read.parquet(report.service_store), services_sql, folder)


def test_user_merge_matches_its_sql_where_profiles_merge(spark):
    from aerotag.operators import merge
    from aerotag.plans import jobs
    from helpers import assert_same_rows

    # At sf0.1 two users bound the same card and both hold a profile.
    folder = tables_dir("sf0.1")
    merged = jobs.user_merge(spark, folder)
    assert merged.where("mergedProfiles > 1").count() >= 1
    assert_same_rows(merged, merge.USER_MERGE_SQL, folder)


def test_command_line_backfill_resumes(spark, scratch, capsys):
    from aerotag.__main__ import main

    args = ["backfill", "--tables", tables_dir("sf0.001"), "--root", scratch]
    assert main([*args, "--start", "2025-03-14", "--end", "2025-03-16"]) == 0
    assert main([*args, "--start", "2025-03-14", "--end", "2025-03-18"]) == 0
    written = [line for line in capsys.readouterr().out.splitlines() if line.startswith("written")]
    assert len(written) == 5
    store = SnapshotStore(spark, f"{scratch}/cip_user_counters", schemas.SERVICE_PROFILE)
    assert daily.service_store(TableFolder(spark, tables_dir("sf0.001")), scratch).completed() == []
    assert store.completed() == [dt.date(2025, 3, d) for d in range(14, 19)]


def test_command_line_daily_run_defaults_to_today(spark, scratch):
    from aerotag.__main__ import main, run_date

    today = run_date(spark, dt.datetime.now(dt.timezone.utc))
    assert main(["daily", "--tables", tables_dir("sf0.001"), "--root", scratch]) == 0
    assert daily.user_store(TableFolder(spark, tables_dir("sf0.001")), scratch).is_complete(today)


def test_run_date_is_local(spark):
    from aerotag.__main__ import run_date

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "+08:00")
        assert run_date(spark, dt.datetime(2025, 3, 19, 22, tzinfo=dt.timezone.utc)) == dt.date(2025, 3, 20)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_missed_and_late_dates_count_once(spark, scratch):
    tables = TableFolder(spark, tables_dir("sf0.01"))

    def counted(root, *days):
        for day in days:
            daily._service_store_step(tables, f"{scratch}/{root}", f"2025-03-{day}")
        return daily.service_store(tables, f"{scratch}/{root}").read("2025-03-20").agg(F.sum("limousineUsageNum")).first()[0]

    assert counted("all", 18, 19, 20) == counted("missed", 18, 20) == counted("late", 18, 20, 19)


def test_patches_that_arrive_later_are_applied_once(spark, scratch):
    class Tables(TableFolder):
        # Patches made up for the test.
        patches = [(1, "1*", "1", "first"), (2, "2*", "2", "first")]

        def user_profile_patches(self):
            rows = spark.createDataFrame(self.patches, "patch_seq long, id string, longTengId string, parkingUsage string")
            return rows.select("patch_seq", *(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.USER_PROFILE))

    tables = Tables(spark, tables_dir("sf0.001"))
    daily._user_store_step(tables, scratch, "2025-03-18", "T")
    tables.patches = [*tables.patches, (3, "2*", "2", "second"), (4, "3*", "3", "second")]
    daily._user_store_step(tables, scratch, "2025-03-19", "T")
    daily._user_store_step(tables, scratch, "2025-03-20", "T")
    users = daily.user_store(tables, scratch).read("2025-03-20").where(F.col("id").isin("1*", "2*", "3*"))
    assert {r.id: r.parkingUsage for r in users.collect()} == {"1*": "first", "2*": "second", "3*": "second"}
    taken = daily._new_patches(tables, scratch, "2025-03-21", dt.date(2025, 3, 20))
    assert taken.count() == 0


def test_a_long_chain_of_users_is_one_person(spark, scratch):
    pairs = [(u, f"c{c}") for c in range(200) for u in (c, c + 1)]
    bindings = spark.createDataFrame([(u, c, dt.datetime(2025, 1, 1)) for u, c in pairs], "user_id long, dragoncode string, createtime timestamp_ntz")
    cards = spark.createDataFrame([(f"c{c}",) for c in range(200)], "dragoncode string")
    got = merge.identity_clusters(bindings, cards, scratch).collect()
    assert len(got) == 201 and {r.primary_user_id for r in got} == {200}


def test_daily_command_gives_the_same_store_from_orders_landed_by_day(spark, scratch):
    from aerotag.__main__ import main

    tables = tables_dir("sf0.001")
    day = ["--as-of", "2025-03-20", "--stamp", "T"]
    assert main(["land-orders", "--tables", tables, "--out", f"{scratch}/orders"]) == 0
    assert main(["daily", "--tables", tables, "--root", f"{scratch}/a", *day]) == 0
    assert main(["daily", "--tables", tables, "--root", f"{scratch}/b", *day, "--orders-by-day", f"{scratch}/orders"]) == 0
    for store in ("dmp_user", "cip_user"):
        a, b = (rows(spark.read.parquet(f"{scratch}/{root}/{store}/as_of=2025-03-20")) for root in "ab")
        assert [r[:-1] for r in a] == [r[:-1] for r in b]  # all but the attempt's name
