"""Every catalogue job against its hand-written DuckDB statement, on small and odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from aerotag.operators import (
    billing, cards, counter, history, lapsed, merge, quarantine, recommend, spend, trend, upsert, usage, value, words,
)
from aerotag.plans import daily, jobs, profile_builds, publish
from aerotag.sources import landing, schemas
from aerotag.sources.snapshots import landed_table_sql
from aerotag.streaming import order_landing, word_stream
from helpers import assert_same_rows, tables_dir

DAY = jobs.RUN_DATE
RECENT = dict(first_day=(DAY - dt.timedelta(days=180)).isoformat(), updated_at=jobs.RUN_STAMP)
YESTERDAY = (DAY - dt.timedelta(days=1)).isoformat()
DAILY = dict(first_day=YESTERDAY, last_day=YESTERDAY)
BACKFILL = dict(
    first_day=(jobs.BACKFILL_START - dt.timedelta(days=1)).isoformat(),
    last_day=(jobs.BACKFILL_END - dt.timedelta(days=1)).isoformat(),
)

CASES = {
    "card_holdings": (jobs.card_holdings, cards.CARD_HOLDINGS_SQL),
    "card_tier_rows": (jobs.card_tier_rows, cards.CARD_TIER_ROWS_SQL),
    "card_tiers": (jobs.card_tiers, cards.CARD_TIERS_SQL.format(updated_at=jobs.RUN_STAMP)),
    "card_tiers_all_cards": (jobs.card_tiers_all_cards, cards.CARD_TIERS_ALL_CARDS_SQL.format(updated_at=jobs.RUN_STAMP)),
    "card_tiers_low_card_ids": (jobs.card_tiers_low_card_ids, cards.CARD_TIERS_LOW_CARD_IDS_SQL),
    "card_tier_list": (jobs.card_tier_list, cards.CARD_TIER_LIST_SQL),
    "card_fallback_labels": (jobs.card_fallback_labels, cards.CARD_FALLBACK_LABELS_SQL),
    "distinct_user_tiers": (jobs.distinct_user_tiers, cards.DISTINCT_USER_TIERS_SQL),
    "valid_cards_sql": (jobs.valid_cards_sql, cards.VALID_CARDS_SQL),
    "card_band_union": (jobs.card_band_union, cards.CARD_BAND_UNION_SQL),
    "valid_bindings": (jobs.valid_bindings, cards.VALID_BINDINGS_SQL),
    "valid_issuers": (jobs.valid_issuers, cards.VALID_ISSUERS_SQL),
    "unmatched_bindings": (jobs.unmatched_bindings, cards.UNMATCHED_BINDINGS_SQL),
    "tier_user_counts": (jobs.tier_user_counts, cards.TIER_USER_COUNTS_SQL),
    "usage_counter": (jobs.usage_counter, counter.USAGE_COUNTER_SQL.format(**DAILY)),
    "usage_counter_backfill": (jobs.usage_counter_backfill, counter.USAGE_COUNTER_SQL.format(**BACKFILL)),
    "patch_collapse": (jobs.patch_collapse, upsert.PATCH_COLLAPSE_SQL),
    "profile_upsert": (jobs.profile_upsert, upsert.PROFILE_UPSERT_SQL),
    "profile_upsert_in_buckets": (jobs.profile_upsert_in_buckets, upsert.PROFILE_UPSERT_SQL),
    "dmp_user_profile_build": (jobs.dmp_user_profile_build, profile_builds.DMP_USER_PROFILE_BUILD_SQL.format(**RECENT)),
    "cip_profile_build": (jobs.cip_profile_build, profile_builds.CIP_PROFILE_BUILD_SQL.format(**DAILY)),
    "user_merge": (jobs.user_merge, merge.USER_MERGE_SQL),
    "daily_profile_run": (jobs.daily_profile_run, daily.FIRST_RUN_USER_STORE_SQL.format(**RECENT)),
    "rejected_orders": (jobs.rejected_orders, quarantine.REJECTED_ORDERS_SQL),
    "rejected_cards": (jobs.rejected_cards, quarantine.REJECTED_CARDS_SQL),
    "rejected_bindings": (jobs.rejected_bindings, quarantine.REJECTED_BINDINGS_SQL),
    "rejected_order_details": (jobs.rejected_order_details, quarantine.REJECTED_ORDER_DETAILS_SQL),
    "snapshot_bindings": (jobs.snapshot_bindings, landed_table_sql("tb_bindrecord", schemas.BINDINGS)),
    "snapshot_cards": (jobs.snapshot_cards, landed_table_sql("tbldragoncard", schemas.CARDS)),
    "snapshot_issuers": (jobs.snapshot_issuers, landed_table_sql("tblagentinfo", schemas.ISSUERS)),
    "snapshot_orders": (jobs.snapshot_orders, landed_table_sql("tb_order", schemas.ORDERS)),
    "snapshot_order_details": (jobs.snapshot_order_details, landed_table_sql("tb_order_cip", schemas.ORDER_DETAILS)),
    "order_detail_amounts": (jobs.order_detail_amounts, spend.ORDER_DETAIL_AMOUNTS_SQL),
    "average_order_amount": (jobs.average_order_amount, spend.AVERAGE_ORDER_AMOUNT_SQL),
    "line_tokens": (jobs.line_tokens, words.LINE_TOKENS_SQL),
    "word_count": (jobs.word_count, words.WORD_COUNT_SQL),
    "word_count_lines": (jobs.word_count_lines, words.WORD_COUNT_LINES_SQL),
    "stream_word_count": (jobs.stream_word_count, word_stream.STREAM_WORD_COUNT_SQL),
    "stream_word_count_totals": (jobs.stream_word_count_totals, words.WORD_COUNT_SQL),
    "order_age_days": (jobs.order_age_days, usage.ORDER_AGE_DAYS_SQL.format(as_of=DAY.isoformat())),
    "date_span_days": (jobs.date_span_days, usage.DATE_SPAN_DAYS_SQL.format(as_of_compact=DAY.strftime("%Y%m%d"))),
    "recent_orders": (jobs.recent_orders, usage.RECENT_ORDERS_SQL.format(**RECENT)),
    "usage_counts": (jobs.usage_counts, usage.USAGE_COUNTS_SQL.format(**RECENT)),
    "usage_count_pivot": (jobs.usage_count_pivot, usage.USAGE_COUNT_PIVOT_SQL.format(**RECENT)),
    "usage_tier_patches": (jobs.usage_tier_patches, usage.USAGE_TIER_PATCHES_SQL.format(**RECENT)),
    "usage_tiers": (jobs.usage_tiers, usage.USAGE_TIERS_SQL.format(**RECENT)),
    "usage_tiers_fill_never": (jobs.usage_tiers_fill_never, usage.USAGE_TIERS_FILL_NEVER_SQL.format(**RECENT)),
    "daily_limousine_orders": (jobs.daily_limousine_orders, counter.DAILY_LIMOUSINE_ORDERS_SQL.format(**DAILY)),
    "lapsed_usage_tiers": (jobs.lapsed_usage_tiers, lapsed.LAPSED_USAGE_TIERS_SQL.format(**RECENT)),
    "usage_tier_trend": (jobs.usage_tier_trend, trend.USAGE_TIER_TREND_SQL.format(as_of=DAY.isoformat(), days=180)),
    "product_recommendations": (jobs.product_recommendations, recommend.PRODUCT_RECOMMENDATIONS_SQL.format(k=10)),
    "publish_profiles": (jobs.publish_profiles, publish.CHANGED_DOCUMENTS_SQL.format(**RECENT, counted_day=YESTERDAY)),
    "land_source_tables": (jobs.land_source_tables, landing.LANDED_FIGURES_SQL),
    "land_new_orders": (jobs.land_new_orders, order_landing.LANDED_ORDERS_SQL),
    "linked_users": (jobs.linked_users, merge.LINKED_USERS_SQL),
    "issuer_monthly_use": (jobs.issuer_monthly_use, billing.ISSUER_MONTHLY_USE_SQL),
    "profile_history": (jobs.profile_history, history.PROFILE_HISTORY_SQL),
    "user_value_scores": (jobs.user_value_scores, value.USER_VALUE_SCORES_SQL.format(as_of=DAY.isoformat())),
    "daily_usage_delta": (jobs.daily_usage_delta, counter.DAILY_USAGE_DELTA_SQL.format(**DAILY)),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, name, folder):
    job, sql = CASES[name]
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), sql, path)


PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_plans_stay_in_the_jvm(spark, name):
    from helpers import plan_text

    job, _ = CASES[name]
    plan = plan_text(job(spark, tables_dir("sf0.001")))
    assert not [node for node in PYTHON_NODES if node in plan]
