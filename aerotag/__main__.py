"""Command line.

``python -m aerotag daily --tables DIR --root DIR [--as-of DATE]`` runs the
scheduled daily job (quarantine tables, user profile store, service store) for
one run date (default: today, in the session's time zone), resuming after a failed run.

``python -m aerotag land-orders --tables DIR --out DIR`` lands the order table by
day; run again, it lands new files alone. ``daily --orders-by-day DIR`` does the same and
then reads only the days that a tag needs.

``python -m aerotag publish --tables DIR --root DIR --as-of DATE --nodes HOST`` sends the
documents that a daily run added or changed to the document store.

``python -m aerotag apply-patches --tables DIR --root DIR --as-of DATE`` upserts the pending
profile patches into a store of its own that rewrites only the buckets they fall in.

``python -m aerotag job NAME --tables DIR --out DIR`` runs one job of the
catalogue (``aerotag.plans.jobs``) and writes its result as Parquet to a new
folder ``DIR``.

``python -m aerotag stream-words --source DIR --sink DIR --checkpoint DIR
[--totals]`` runs the per-second (or running-total) word count over text-line
files arriving under ``--source`` until it is stopped; ``--once`` processes
what is there and stops. With ``--host H --port P --log DIR`` in place of ``--source``
it counts the lines a socket sends, second by second, and keeps them in ``--log``.

``python -m aerotag compact-words --sink DIR [--totals]`` folds the completed
micro-batch buckets of a word-count sink into one table.

``python -m aerotag backfill --tables DIR --root DIR --start DATE --end DATE``
applies the limousine counter for every run date from start to end to the
service store under ``--root``, one snapshot per day, skipping days already
done, so it resumes after a stop without counting a day twice.

Run it where a Spark session can be created (for example under spark-submit).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from aerotag.operators.upsert import upsert_user_profiles
from aerotag.plans import daily, jobs, profile_builds, publish
from aerotag.sources import schemas
from aerotag.sources.buckets import BucketStore
from aerotag.sources.order_days import land_by_day, read_by_day
from aerotag.sources.snapshots import SnapshotStore
from aerotag.sources.tables import TableFolder
from aerotag.streaming import socket_source, word_stream


def catalogue_jobs() -> dict:
    """Catalogue functions of (spark, tables_dir), by name."""
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__ and name != "work_dir"
    }


def run_date(spark: SparkSession, now: dt.datetime) -> dt.date:
    """The date of ``now`` in the session's time zone, in which orders are dated."""
    return spark.range(1).select(F.lit(now).cast("date")).first()[0]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerotag")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily", help="run every tag job for one date and refresh both stores")
    run.add_argument("--tables", required=True, help="folder with one <table>.parquet per source table")
    run.add_argument("--root", required=True, help="shared folder of the stores and quarantine tables")
    run.add_argument(
        "--as-of",
        type=dt.date.fromisoformat,
        default=None,
        help="run date, YYYY-MM-DD; default: today, in the session's time zone",
    )
    run.add_argument("--stamp", help="update time written into profiles (ISO-8601); default: now, UTC")
    run.add_argument("--orders-by-day", help="folder of land-orders, brought up to date; default: the order table in --tables")
    land = sub.add_parser("land-orders", help="land the order table by day, for jobs on recent orders")
    land.add_argument("--tables", required=True, help="folder with one <table>.parquet per source table")
    land.add_argument("--out", required=True, help="shared folder for the orders")
    send = sub.add_parser("publish", help="send the documents that a daily run changed to the document store")
    send.add_argument("--tables", required=True, help="folder with one <table>.parquet per source table")
    send.add_argument("--root", required=True, help="shared folder of the stores")
    send.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    send.add_argument("--nodes", required=True, help="host of the document store")
    send.add_argument("--port", type=int, default=9200)
    patch = sub.add_parser("apply-patches", help="upsert pending profile patches into a store in buckets")
    patch.add_argument("--tables", required=True, help="folder with one <table>.parquet per source table")
    patch.add_argument("--root", required=True, help="shared folder of the stores")
    patch.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    patch.add_argument("--buckets", type=int, default=256, help="parts of a new store, some hundred megabytes each")
    one = sub.add_parser("job", help="run one catalogue job and write its result as Parquet")
    one.add_argument("name", choices=sorted(catalogue_jobs()))
    one.add_argument("--tables", required=True, help="folder with one <table>.parquet per source table")
    one.add_argument("--out", required=True, help="new folder for the result")
    stream = sub.add_parser("stream-words", help="run a streaming word count until stopped")
    feed = stream.add_mutually_exclusive_group(required=True)
    feed.add_argument("--source", help="folder where Parquet text-line files arrive")
    feed.add_argument("--host", help="host that sends lines")
    stream.add_argument("--port", type=int, default=9999, help="its port")
    stream.add_argument("--log", help="shared folder for the lines received from --host")
    stream.add_argument("--sink", required=True, help="folder of the counts")
    stream.add_argument("--checkpoint", required=True, help="shared folder of the stream's checkpoint")
    stream.add_argument("--totals", action="store_true", help="running totals instead of per-second counts")
    stream.add_argument("--once", action="store_true", help="process the files present, then stop")
    compact = sub.add_parser("compact-words", help="fold completed micro-batch buckets of a word-count sink")
    compact.add_argument("--sink", required=True)
    compact.add_argument("--totals", action="store_true", help="the sink holds running totals")
    fill = sub.add_parser("backfill", help="build a store of limousine counters alone for a range of run dates")
    fill.add_argument("--tables", required=True, help="folder with one <table>.parquet per source table")
    fill.add_argument("--root", required=True, help="shared folder of the stores")
    fill.add_argument("--start", required=True, type=dt.date.fromisoformat)
    fill.add_argument("--end", required=True, type=dt.date.fromisoformat)
    args = parser.parse_args(argv)

    if args.command == "backfill":
        spark = SparkSession.builder.appName("aerotag-backfill").getOrCreate()
        tables = TableFolder(spark, args.tables)
        store = SnapshotStore(spark, f"{args.root}/cip_user_counters", schemas.SERVICE_PROFILE, "cip_user_counters")
        done = profile_builds.run_counter_days(store, tables.service_profiles(), tables.orders(), args.start, args.end)
        for day in done:
            print(f"written {store.snapshot_path(day)}")
        return 0

    if args.command == "apply-patches":
        spark = SparkSession.builder.appName("aerotag-apply-patches").getOrCreate()
        tables = TableFolder(spark, args.tables)
        store = BucketStore(spark, f"{args.root}/dmp_user_buckets", schemas.USER_PROFILE, buckets=args.buckets, name="dmp_user")
        written = store.update(args.as_of, tables.user_profiles(), tables.user_profile_patches(), upsert_user_profiles)
        print(f"buckets written: {len(written)}")
        return 0

    if args.command == "stream-words":
        spark = SparkSession.builder.appName("aerotag-stream-words").getOrCreate()
        if args.host:
            lines = socket_source.read_socket_stream(spark, args.log or f"{args.sink}-received", args.host, args.port)
        else:
            lines = word_stream.read_line_stream(spark, args.source)
        per_batch = word_stream.start_batch_counts if args.host else word_stream.start_per_second_counts
        start = word_stream.start_running_totals if args.totals else per_batch
        query = start(lines, args.sink, args.checkpoint, trigger=None if args.once else "1 second")
        query.awaitTermination()
        return 0

    if args.command == "compact-words":
        spark = SparkSession.builder.appName("aerotag-compact-words").getOrCreate()
        compact_fn = word_stream.compact_running_totals if args.totals else word_stream.compact_per_second_counts
        path = compact_fn(spark, args.sink)
        print(f"compacted {path}" if path else "nothing to compact")
        return 0

    if args.command == "land-orders":
        spark = SparkSession.builder.appName("aerotag-land-orders").getOrCreate()
        for path in land_by_day(spark, TableFolder(spark, args.tables).path("tb_order"), args.out):
            print(f"landed {path}")
        return 0

    if args.command == "publish":
        spark = SparkSession.builder.appName("aerotag-publish").getOrCreate()
        publish.send(publish.changed_documents(TableFolder(spark, args.tables), args.root, args.as_of), args.nodes, args.port)
        return 0

    if args.command == "job":
        spark = SparkSession.builder.appName(f"aerotag-{args.name}").getOrCreate()
        catalogue_jobs()[args.name](spark, args.tables).write.parquet(args.out)
        print(f"written {args.out}")
        return 0

    spark = SparkSession.builder.appName("aerotag-daily").getOrCreate()
    now = dt.datetime.now(dt.timezone.utc)
    stamp = args.stamp or now.isoformat(timespec="milliseconds")
    as_of = args.as_of or run_date(spark, now)
    tables = TableFolder(spark, args.tables)
    if args.orders_by_day:
        landed = land_by_day(spark, tables.path("tb_order"), args.orders_by_day)
        tables = TableFolder(spark, args.tables, orders=read_by_day(spark, *landed))
    report = daily.daily_profile_run(tables, args.root, as_of, stamp)
    for path in report.written:
        print(f"written {path}")
    for path in report.skipped:
        print(f"already done {path}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
