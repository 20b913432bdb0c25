"""The job catalogue: every tag job as a function of (spark, tables_dir).

``tables_dir`` is a folder holding one ``<table>.parquet`` per source table
(see ``aerotag.sources.schemas.TABLES``). Each function reads the whole tables
it needs with their declared schemas and returns the job's result as a
DataFrame. Jobs whose work includes writing (snapshots, quarantine tables,
reports, profile stores, streams) write under the session's shared work folder
(``spark.checkpoint.dir``), in a sub-folder per source folder and job (each
run in a new attempt folder; nothing is deleted), and return what they wrote,
read back.

The catalogue pins its run date and update stamp (``RUN_DATE``, ``RUN_STAMP``)
so that its results are reproducible; a scheduler calls the operators or
``aerotag.plans.daily.daily_profile_run`` with the real date instead.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from aerotag import __version__
from aerotag.operators import (
    billing, cards, counter, history, lapsed, merge, quarantine, recommend, reorder, spend, trend, upsert, usage, value, words,
)
from aerotag.plans import daily, profile_builds, publish
from aerotag.session import shared_work_dir
from aerotag.sources import schemas
from aerotag.sources.buckets import BucketStore
from aerotag.sources.landing import LANDINGS, land_source_tables as land_tables
from aerotag.sources.order_days import land_by_day, read_by_day
from aerotag.sources.ranges import ParquetSource
from aerotag.sources.snapshots import Attempts, SnapshotStore, land_snapshot
from aerotag.sources.tables import TableFolder, check_schema, file_versions
from aerotag.streaming import order_landing, socket_source, word_stream

# Pinned run date of the catalogue and the update stamp written into profiles.
RUN_DATE = dt.date(2025, 3, 20)
RUN_STAMP = "2025-03-20T06:00:00.000+08:00"
# Run dates replayed by the counter backfill (a missed week ending on RUN_DATE).
BACKFILL_START = dt.date(2025, 3, 14)
BACKFILL_END = RUN_DATE
# First day of the month for which the chance of another order is estimated.
CAMPAIGN_START = dt.date(2025, 3, 1)
# Bytes of files that a stream takes in one micro-batch. Each has a fixed cost, so a table of many small files needs few.
STREAMED_TOGETHER = 1 << 30
# Tables that the daily run reads.
DAILY_TABLES = ("tblagentinfo", "tbldragoncard", "tb_bindrecord", "tb_order", "tb_order_cip", "dmp_user", "cip_user", "dmp_user_patch")
# Database reads of the snapshots: configured upper id bound and number of
# parallel id ranges (the bounds only split the read; no row is filtered).
BINDING_ID_BOUND, BINDING_READ_RANGES = 13_722_414, 200
CARD_READ_RANGES = 400


def work_dir(spark: SparkSession, tables_dir: str, job: str, *tables: str) -> str:
    """Output folder of ``job`` for the tables in ``tables_dir``, under the shared work folder.

    With ``tables``, a job that resumes its earlier output gets a new folder once
    the files of one of them change.

    The folder names the package version, so outputs (and stream checkpoints)
    of another version are never resumed.
    """
    root = tables_dir.rstrip("/")
    versions = [file_versions(spark, f"{root}/{name}.parquet") for name in tables]
    tag = hashlib.sha1(f"{root}{versions or ''}".encode()).hexdigest()[:12]
    return f"{shared_work_dir(spark)}/aerotag/{__version__}/{tag}/{job}"


def _t(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


def _by_day(spark: SparkSession, tables_dir: str) -> TableFolder:
    """The tables with the orders landed by day: each file of the order table once for all jobs."""
    paths = land_by_day(spark, _t(spark, tables_dir).path("tb_order"), work_dir(spark, tables_dir, "orders_by_day"))
    return TableFolder(spark, tables_dir, orders=read_by_day(spark, *paths))


def _upserted(spark: SparkSession, tables_dir: str, job: str, tag: DataFrame, into_services=None) -> DataFrame:
    """``tag``, written once, after its upsert into the job's snapshot of a profile store.

    The store is that of user profiles, or of service documents if ``into_services``
    (stored, tag) -> DataFrame is given.
    """
    t, folder = _t(spark, tables_dir), work_dir(spark, tables_dir, job)
    rows = spark.read.schema(tag.schema).parquet(Attempts(spark, f"{folder}/tag").write_parquet(tag))
    name = "dmp_user" if into_services is None else "cip_user"
    store = SnapshotStore(spark, f"{folder}/{name}", schemas.TABLES[name], name)
    upsert_tag = into_services or profile_builds.upsert_user_tags
    profile_builds.build_snapshot(store, t.read(name), RUN_DATE, lambda base: upsert_tag(base, rows))
    return rows


# Card tiers -----------------------------------------------------------------


def card_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid bindings matched to valid cards and issuers, one row per matching triple."""
    t = _t(spark, tables_dir)
    return cards.card_holdings(t.bindings(), t.cards(), t.issuers())


def card_tier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card holding classified into one membership tier."""
    t = _t(spark, tables_dir)
    return cards.card_tier_rows(t.bindings(), t.cards(), t.issuers())


def card_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily card tier tag: each user's distinct tiers over all cards but id 300,000,000."""
    t = _t(spark, tables_dir)
    tag = cards.card_tiers(t.bindings(), t.cards(), t.issuers(), RUN_STAMP, cards.without_band_split_card())
    return _upserted(spark, tables_dir, "card_tiers", tag)


def card_tiers_all_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card tier tag over every card, in one wide card scan."""
    t = _t(spark, tables_dir)
    tag = cards.card_tiers(t.bindings(), t.cards(), t.issuers(), RUN_STAMP, cards.all_cards())
    return _upserted(spark, tables_dir, "card_tiers_all_cards", tag)


def card_tiers_low_card_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card tier tag over cards with ids below 29,725,601, without an update time."""
    t = _t(spark, tables_dir)
    tag = cards.card_tiers(t.bindings(), t.cards(), t.issuers(), None, cards.low_card_ids())
    return _upserted(spark, tables_dir, "card_tiers_low_card_ids", tag)


def card_tier_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older service-store tier list: tiers with repeats plus one fallback per bound card."""
    t = _t(spark, tables_dir)
    tag = cards.card_tier_list(t.bindings(), t.cards(), t.issuers(), cards.low_card_ids())
    return _upserted(spark, tables_dir, "card_tier_list", tag, profile_builds.upsert_card_tier_lists)


def card_fallback_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fallback label rows the older tier list adds, one per bound card."""
    t = _t(spark, tables_dir)
    return cards.card_fallback_labels(t.bindings(), t.cards(), cards.low_card_ids())


def distinct_user_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user, tier) pairs over all cards."""
    t = _t(spark, tables_dir)
    return cards.distinct_user_tiers(t.bindings(), t.cards(), t.issuers())


def valid_cards_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with a real issuer and no missing field, listed by SQL over a temporary view."""
    return cards.valid_cards_sql(spark, _t(spark, tables_dir).cards())


def card_band_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cards read as two id bands split at 300,000,000 and appended."""
    return cards.card_band_union(spark, ParquetSource(_t(spark, tables_dir).path("tbldragoncard")))


def valid_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bindings with a user and a card code."""
    return cards.valid_bindings(_t(spark, tables_dir).bindings())


def valid_issuers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issuers with an id and a name."""
    return cards.valid_issuers(_t(spark, tables_dir).issuers())


def unmatched_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable bindings whose card code matches no card."""
    t = _t(spark, tables_dir)
    return cards.unmatched_bindings(t.bindings(), t.cards())


def tier_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of users holding each tier in the daily card tier tag."""
    t = _t(spark, tables_dir)
    return cards.tier_user_counts(t.bindings(), t.cards(), t.issuers(), cards.without_band_split_card())


# Quarantine -----------------------------------------------------------------


def _quarantined(spark: SparkSession, tables_dir: str, name: str, rejected: DataFrame) -> DataFrame:
    target = Attempts(spark, work_dir(spark, tables_dir, f"quarantine/{name}")).new()
    quarantine.write_quarantine(rejected, target)
    return spark.read.parquet(target)


def rejected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders missing a field the usage tags need, written as a quarantine table."""
    return _quarantined(spark, tables_dir, "orders", quarantine.rejected_orders(_t(spark, tables_dir).orders()))


def rejected_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards the card tier jobs drop, written as a quarantine table."""
    return _quarantined(spark, tables_dir, "cards", quarantine.rejected_cards(_t(spark, tables_dir).cards()))


def rejected_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bindings missing the user or the card code, written as a quarantine table."""
    return _quarantined(spark, tables_dir, "bindings", quarantine.rejected_bindings(_t(spark, tables_dir).bindings()))


def rejected_order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines the average spend tag cannot use, written as a quarantine table."""
    t = _t(spark, tables_dir)
    return _quarantined(spark, tables_dir, "order_details", quarantine.rejected_order_details(t.order_details(), t.orders()))


# Snapshots ------------------------------------------------------------------


def _snapshot(spark: SparkSession, tables_dir: str, table: str, id_column: str | None = None, upper: int = 1, parts: int = 1) -> DataFrame:
    target = Attempts(spark, work_dir(spark, tables_dir, f"snapshots/{table}")).new()
    source = ParquetSource(_t(spark, tables_dir).path(table))
    land_snapshot(spark, source, schemas.TABLES[table], table, target, id_column, 1, upper, parts)
    return spark.read.schema(schemas.TABLES[table]).parquet(target)


def snapshot_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The binding table landed as a snapshot with its declared schema."""
    return _snapshot(spark, tables_dir, "tb_bindrecord", "id", BINDING_ID_BOUND, BINDING_READ_RANGES)


def snapshot_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card table landed as a snapshot with its declared schema."""
    return _snapshot(spark, tables_dir, "tbldragoncard", "dragoncardid", cards.CARD_ID_BOUND, CARD_READ_RANGES)


def snapshot_issuers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issuer table landed as a snapshot with its declared schema."""
    return _snapshot(spark, tables_dir, "tblagentinfo")


def snapshot_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table landed as a snapshot with its declared schema."""
    return _snapshot(spark, tables_dir, "tb_order")


def snapshot_order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order product-line table landed as a snapshot with its declared schema."""
    return _snapshot(spark, tables_dir, "tb_order_cip")


def land_source_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All source tables of the tag jobs landed in one run: rows, distinct ids, least and greatest id of each."""
    t = _t(spark, tables_dir)
    manifest = land_tables(spark, {name: ParquetSource(t.path(name)) for name in LANDINGS}, work_dir(spark, tables_dir, "landed_tables"))
    return manifest.drop("path", "version")


def land_new_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table streamed in deliveries of bounded size, each order row landed once."""
    root, path = work_dir(spark, tables_dir, "land_new_orders", "tb_order"), _t(spark, tables_dir).path("tb_order")
    check_schema(spark.read.parquet(path).schema, schemas.ORDERS, "tb_order")
    orders = order_landing.read_order_stream(spark, path, max_bytes_per_trigger=STREAMED_TOGETHER)
    order_landing.start_order_landing(orders, f"{root}/orders", f"{root}/checkpoint", trigger=None).awaitTermination()
    return order_landing.read_landed_orders(spark, f"{root}/orders")


# Usage tags -----------------------------------------------------------------


def recent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete orders at most 180 days old on the run date, future dates included."""
    return usage.recent_orders(_by_day(spark, tables_dir).orders(), RUN_DATE)


def usage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent order rows per user and order type."""
    return usage.usage_counts(_by_day(spark, tables_dir).orders(), RUN_DATE)


def usage_count_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent counts of the five tagged products side by side, per active user."""
    return usage.usage_count_pivot(_by_day(spark, tables_dir).orders(), RUN_DATE)


def usage_tier_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse usage-tag patches, one per user and order type."""
    return usage.usage_tier_patches(_by_day(spark, tables_dir).orders(), RUN_DATE, RUN_STAMP)


def usage_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage tag: high or normal recent use of five products per user."""
    tag = usage.usage_tiers(_by_day(spark, tables_dir).orders(), RUN_DATE, RUN_STAMP)
    return _upserted(spark, tables_dir, "usage_tiers", tag)


def usage_tiers_fill_never(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage tag with the 'never uses' label for unused products."""
    tag = usage.usage_tiers(_by_day(spark, tables_dir).orders(), RUN_DATE, RUN_STAMP, fill_never=True)
    return _upserted(spark, tables_dir, "usage_tiers_fill_never", tag)


def lapsed_usage_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections of stored usage tags whose users no longer use the product, upserted into the store."""
    tag = lapsed.lapsed_usage_tiers(_t(spark, tables_dir).user_profiles(), _by_day(spark, tables_dir).orders(), RUN_DATE, RUN_STAMP)
    return _upserted(spark, tables_dir, "lapsed_usage_tiers", tag)


def usage_tier_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of users with high or normal use of each product at every month's end."""
    return trend.usage_tier_trend(_t(spark, tables_dir).orders(), RUN_DATE)


def order_age_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of every dated order in calendar days on the run date."""
    return usage.order_age_days(_t(spark, tables_dir).orders(), RUN_DATE)


def date_span_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed day span from each order's date to the run date, both as yyyyMMdd text."""
    return usage.date_span_days(_t(spark, tables_dir).orders(), RUN_DATE)


# Average spend --------------------------------------------------------------


def order_detail_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order product lines with their order's buyer and whole amount."""
    t = _t(spark, tables_dir)
    return spend.order_detail_amounts(t.order_details(), t.orders())


def average_order_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The average spend tag: mean order amount per user and product."""
    t = _t(spark, tables_dir)
    tag = spend.average_order_amount(t.order_details(), t.orders())
    return _upserted(spark, tables_dir, "average_order_amount", tag, profile_builds.upsert_average_spend)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten lounges and restaurants for each user that buyers of the same products also bought."""
    t, folder = _t(spark, tables_dir), work_dir(spark, tables_dir, "product_recommendations")
    baskets = Attempts(spark, f"{folder}/baskets").write_parquet(recommend.user_baskets(t.order_details(), t.orders()))
    return recommend.product_recommendations(spark.read.parquet(baskets))


# Reports on orders ----------------------------------------------------------


def issuer_monthly_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, users and amount of each month, by the issuer of the card they are charged to."""
    t = _t(spark, tables_dir)
    return billing.issuer_monthly_use(t.orders(), t.bindings(), t.cards())


def user_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value tag: each user scored from 1 to 5 by recency, number and amount of orders."""
    activity = value.user_activity(_t(spark, tables_dir).orders(), RUN_DATE)
    written = Attempts(spark, work_dir(spark, tables_dir, "user_value_scores")).write_parquet(activity)
    return value.user_value_scores(spark.read.schema(activity.schema).parquet(written))


def reorder_chance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of each user to order again in the 30 days from CAMPAIGN_START on."""
    features = reorder.reorder_features(_t(spark, tables_dir).orders(), CAMPAIGN_START)
    written = Attempts(spark, work_dir(spark, tables_dir, "reorder_chance")).write_parquet(features)
    return reorder.reorder_chance(spark.read.schema(features.schema).parquet(written))


# Limousine counter ----------------------------------------------------------


def daily_limousine_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete limousine orders of the day before the run date."""
    return counter.daily_limousine_orders(_by_day(spark, tables_dir).orders(), RUN_DATE)


def daily_usage_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the limousine order rows of the day before the run date."""
    return counter.daily_usage_delta(_by_day(spark, tables_dir).orders(), RUN_DATE)


def usage_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service store after the run date's limousine counter, written as its snapshot."""
    t = _by_day(spark, tables_dir)
    store = SnapshotStore(spark, work_dir(spark, tables_dir, "usage_counter"), schemas.SERVICE_PROFILE, "cip_user")
    profile_builds.build_snapshot(store, t.service_profiles(), RUN_DATE, lambda base: counter.usage_counter(base, t.orders(), RUN_DATE))
    return store.read(RUN_DATE)


def usage_counter_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service store after a week of counter run dates applied in one pass."""
    t = _by_day(spark, tables_dir)
    store = SnapshotStore(spark, work_dir(spark, tables_dir, "usage_counter_backfill"), schemas.SERVICE_PROFILE, "cip_user")
    profile_builds.run_counter_range(store, t.service_profiles(), t.orders(), BACKFILL_START, BACKFILL_END)
    return store.read(BACKFILL_END)


# Profile stores -------------------------------------------------------------


def patch_collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending profile patches folded into one patch per id."""
    return upsert.collapse_patches(_t(spark, tables_dir).user_profile_patches(), "id", "patch_seq", upsert.USER_PROFILE_FIELDS)


def profile_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending patches upserted into the stored user profiles, written as a snapshot."""
    t = _t(spark, tables_dir)
    store = SnapshotStore(spark, work_dir(spark, tables_dir, "profile_upsert"), schemas.USER_PROFILE, "dmp_user")
    profile_builds.build_snapshot(
        store, t.user_profiles(), RUN_DATE, lambda base: upsert.upsert_user_profiles(base, t.user_profile_patches())
    )
    return store.read(RUN_DATE)


def profile_upsert_in_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same profiles from a store in buckets, where patches rewrite only the buckets they fall in."""
    t = _t(spark, tables_dir)
    store = BucketStore(spark, work_dir(spark, tables_dir, "profile_upsert_in_buckets"), schemas.USER_PROFILE, buckets=16, name="dmp_user")
    stored, patches = t.user_profiles(), t.user_profile_patches()
    store.update(RUN_DATE - dt.timedelta(days=1), stored, patches.limit(0), upsert.upsert_user_profiles)
    store.update(RUN_DATE, stored, patches, upsert.upsert_user_profiles)
    return store.read(RUN_DATE)


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state each user profile went through while the pending patches were applied."""
    t = _t(spark, tables_dir)
    return history.profile_history(t.user_profiles(), t.user_profile_patches())


def dmp_user_profile_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user profile store after the day's card and usage tags, written as a snapshot."""
    t = _by_day(spark, tables_dir)
    store = SnapshotStore(spark, work_dir(spark, tables_dir, "dmp_user_profile_build"), schemas.USER_PROFILE, "dmp_user")
    profile_builds.build_snapshot(
        store,
        t.user_profiles(),
        RUN_DATE,
        lambda base: profile_builds.dmp_user_profile_build(
            base, t.bindings(), t.cards(), t.issuers(), t.orders(), RUN_DATE, RUN_STAMP
        ),
    )
    return store.read(RUN_DATE)


def cip_profile_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service store after the day's tier lists, average spend and counter, as a snapshot."""
    t = _by_day(spark, tables_dir)
    store = SnapshotStore(spark, work_dir(spark, tables_dir, "cip_profile_build"), schemas.SERVICE_PROFILE, "cip_user")
    profile_builds.build_snapshot(
        store,
        t.service_profiles(),
        RUN_DATE,
        lambda base: profile_builds.cip_profile_build(
            base, t.bindings(), t.cards(), t.issuers(), t.order_details(), t.orders(), RUN_DATE
        ),
    )
    return store.read(RUN_DATE)


def _ran_daily(spark: SparkSession, tables_dir: str) -> tuple[TableFolder, str]:
    """The tables and the root folder of the stores after the daily run for RUN_DATE."""
    t = _by_day(spark, tables_dir)
    root = work_dir(spark, tables_dir, "daily_profile_run", *DAILY_TABLES)
    daily.daily_profile_run(t, root, RUN_DATE, RUN_STAMP)
    return t, root


def daily_profile_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job for RUN_DATE (resuming if it ran before) and return the user store."""
    t, root = _ran_daily(spark, tables_dir)
    return daily.user_store(t, root).read(RUN_DATE)


def publish_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the daily run added or changed, as they are sent to the document store.

    They are written out for ``aerotag.plans.publish.send``, which needs the store's connector.
    """
    changed = publish.changed_documents(*_ran_daily(spark, tables_dir), RUN_DATE)
    outbox = Attempts(spark, work_dir(spark, tables_dir, "publish_profiles"))
    return spark.read.schema(changed.schema).parquet(outbox.write_parquet(changed))


def user_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User profiles of one person held under several user ids merged into one.

    The person's service documents are merged as well and written beside.
    """
    t = _t(spark, tables_dir)
    folder = work_dir(spark, tables_dir, "user_merge")
    identities = merge.identity_clusters(t.bindings(), t.cards(), folder)
    Attempts(spark, f"{folder}/service_documents").write_parquet(merge.merge_service_counters(t.service_profiles(), identities))
    return merge.merge_user_profiles(t.user_profiles(), identities)


def linked_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every user id that is linked to another."""
    return merge.linked_users(_t(spark, tables_dir).read("tb_user_link"))


# Word counts ----------------------------------------------------------------


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text line split into tokens on single spaces."""
    return words.line_tokens(_t(spark, tables_dir).text_lines())


def _counted_words(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The word count, from one pass over the lines: written as a table, and as a text report from that."""
    folder = work_dir(spark, tables_dir, job)
    counts = spark.read.parquet(Attempts(spark, f"{folder}/counts").write_parquet(words.word_count(_t(spark, tables_dir).text_lines())))
    words.write_report(words.report_lines(counts), Attempts(spark, f"{folder}/report").new())
    return counts


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each token occurs across all text lines; the counts are kept with a text report."""
    return _counted_words(spark, tables_dir, "word_count")


def word_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word count as 'word : n' lines, one for each word, also written as text."""
    return words.report_lines(_counted_words(spark, tables_dir, "word_count_lines"))


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the text line table through the per-second word count until it is drained."""
    root = work_dir(spark, tables_dir, "stream_word_count", "text_lines")
    lines = word_stream.read_line_stream(spark, _t(spark, tables_dir).path("text_lines"), max_bytes_per_trigger=STREAMED_TOGETHER)
    query = word_stream.start_per_second_counts(lines, f"{root}/sink", f"{root}/checkpoint", trigger=None)
    query.awaitTermination()
    return word_stream.read_per_second_counts(spark, f"{root}/sink")


def stream_word_count_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the text line table through the running-total word count until it is drained."""
    root = work_dir(spark, tables_dir, "stream_word_count_totals", "text_lines")
    lines = word_stream.read_line_stream(spark, _t(spark, tables_dir).path("text_lines"), max_bytes_per_trigger=STREAMED_TOGETHER)
    query = word_stream.start_running_totals(lines, f"{root}/sink", f"{root}/checkpoint", trigger=None)
    query.awaitTermination()
    return word_stream.read_running_totals(spark, f"{root}/sink")


def stream_word_count_socket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream recorded socket lines through the word count of each arrival second, to the end of the record."""
    root = work_dir(spark, tables_dir, "stream_word_count_socket", "socket_lines")
    record = Attempts(spark, f"{root}/record")
    log = record.latest()
    if log is None:
        log = record.new()
        socket_source.record_batches(_t(spark, tables_dir).read("socket_lines"), log)
    query = word_stream.start_batch_counts(socket_source.read_socket_stream(spark, log), f"{root}/sink", f"{root}/checkpoint", trigger=None)
    query.awaitTermination()
    return word_stream.read_batch_counts(spark, f"{root}/sink")
