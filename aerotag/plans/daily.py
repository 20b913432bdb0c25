"""The scheduled daily run: every tag job for one run date, both stores refreshed.

Steps, each writing its own output folder under ``root`` and independent of
the others:

1. quarantine tables of the order, order line, card and binding rows the tags
   cannot use;
2. the user profile store snapshot: stored profiles, then the day's card tiers
   and usage tiers. Each pending patch is folded in once: every run notes the last
   patch_seq it takes, and the next one goes on from there;
3. the service store snapshot: tier lists, average spend, limousine counter. The
   counter takes in every day since the latest earlier snapshot, so a missed run
   is made up for by the next one. Running the missed date afterwards adds its own
   snapshot and leaves the later ones, which already count its orders, alone.

A step whose output is already committed (an attempt folder with Spark's
``_SUCCESS`` marker) is skipped, so rerunning after a failure resumes with the
first unfinished step, and rerunning after success changes nothing. Nothing is
ever deleted: an unfinished step is redone in a new attempt folder. Every snapshot is built from the
store's latest earlier snapshot, so no day is ever applied twice.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotag.functions.dates import DateLike, as_date
from aerotag.operators import quarantine, upsert
from aerotag.plans import profile_builds
from aerotag.sources import schemas
from aerotag.sources.snapshots import Attempts, SnapshotStore
from aerotag.sources.tables import SourceTables


@dataclass
class RunReport:
    as_of: str
    written: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    user_store: str = ""
    service_store: str = ""


def user_store(tables: SourceTables, root: str) -> SnapshotStore:
    """The user profile store kept under ``root``."""
    return SnapshotStore(tables.spark, f"{root}/dmp_user", schemas.USER_PROFILE, "dmp_user")


def service_store(tables: SourceTables, root: str) -> SnapshotStore:
    """The service document store kept under ``root``."""
    return SnapshotStore(tables.spark, f"{root}/cip_user", schemas.SERVICE_PROFILE, "cip_user")


def _quarantine_step(spark, folder: str, build) -> tuple[str, bool]:
    attempts = Attempts(spark, folder)
    done = attempts.latest()
    if done is not None:
        return done, False
    target = attempts.new()
    quarantine.write_quarantine(build(), target)
    return target, True


def _new_patches(tables: SourceTables, root: str, day: str, before: dt.date | None) -> DataFrame:
    """Pending patches that the snapshot of ``before`` has not taken in, up to the last one there is now.

    The last patch_seq is noted for ``day`` before its snapshot is written; a rerun notes it anew.
    """
    noted = lambda d: Attempts(tables.spark, f"{root}/dmp_user_patches/as_of={as_date(d).isoformat()}")
    patches = tables.user_profile_patches()
    path = noted(before).latest() if before is not None else None
    taken = tables.spark.read.parquet(path).first()["last_seq"] if path else None
    last = patches.agg(F.max("patch_seq")).first()[0]
    last = taken if last is None else last
    noted(day).write_parquet(tables.spark.createDataFrame([(last,)], "last_seq long"))
    fresh = patches.where(F.col("patch_seq") <= F.lit(last).cast("long"))
    return fresh if taken is None else fresh.where(F.col("patch_seq") > taken)


def _user_store_step(tables: SourceTables, root: str, day: str, updated_at: str) -> tuple[str, bool]:
    users = user_store(tables, root)
    if users.is_complete(day):
        return users.snapshot_path(day), False
    pending = _new_patches(tables, root, day, users.latest_before(day))
    path = profile_builds.build_snapshot(
        users,
        tables.user_profiles(),
        day,
        lambda base: profile_builds.dmp_user_profile_build(
            base, tables.bindings(), tables.cards(), tables.issuers(), tables.orders(), day, updated_at, pending=pending
        ),
    )
    return path, True


def _service_store_step(tables: SourceTables, root: str, day: str) -> tuple[str, bool]:
    services = service_store(tables, root)
    if services.is_complete(day):
        return services.snapshot_path(day), False
    before = services.latest_before(day)
    since = before + dt.timedelta(days=1) if before is not None else None
    path = profile_builds.build_snapshot(
        services,
        tables.service_profiles(),
        day,
        lambda base: profile_builds.cip_profile_build(
            base, tables.bindings(), tables.cards(), tables.issuers(), tables.order_details(), tables.orders(), day, since
        ),
    )
    return path, True


def daily_profile_run(tables: SourceTables, root: str, as_of: DateLike, updated_at: str, parallel_steps: int = 3) -> RunReport:
    """Run every tag job for ``as_of`` and refresh both stores under ``root``.

    The six steps are independent, so up to ``parallel_steps`` of them are
    submitted at once from driver threads; Spark schedules their stages side by
    side, filling the executors that one step's small or finishing stages
    leave idle. A failed step fails the run after the others have finished;
    rerunning redoes only the unfinished steps.
    """
    spark = tables.spark
    day = as_date(as_of).isoformat()
    q_root = f"{root}/quarantine/as_of={day}"
    steps = [
        lambda: _user_store_step(tables, root, day, updated_at),
        lambda: _service_store_step(tables, root, day),
        lambda: _quarantine_step(spark, f"{q_root}/orders", lambda: quarantine.rejected_orders(tables.orders())),
        lambda: _quarantine_step(spark, f"{q_root}/cards", lambda: quarantine.rejected_cards(tables.cards())),
        lambda: _quarantine_step(spark, f"{q_root}/bindings", lambda: quarantine.rejected_bindings(tables.bindings())),
        lambda: _quarantine_step(
            spark,
            f"{q_root}/order_details",
            lambda: quarantine.rejected_order_details(tables.order_details(), tables.orders()),
        ),
    ]
    with ThreadPoolExecutor(max_workers=max(1, parallel_steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        wait(futures)
    results = [f.result() for f in futures]
    report = RunReport(as_of=day, user_store=results[0][0], service_store=results[1][0])
    for path, written in results:
        (report.written if written else report.skipped).append(path)
    return report


# The first run's user store as DuckDB SQL: the stored profiles with the pending
# patches folded in, then the day's card and usage tags.
FIRST_RUN_USER_STORE_SQL = profile_builds.DMP_USER_PROFILE_BUILD_SQL.replace(
    "FROM dmp_user s FULL OUTER JOIN p", f"FROM ({upsert.PROFILE_UPSERT_SQL}) s FULL OUTER JOIN p"
)
