"""Plan shapes at scale: how many shuffles each main job needs.

Automatic broadcasts are switched off, as they would be for tables far larger
than the broadcast threshold; only the size-checked issuer broadcast remains.
"""

from __future__ import annotations

import re

import pytest

from aerotag.operators import cards, spend, upsert, usage, words
from aerotag.plans import jobs
from aerotag.sources.tables import TableFolder
from helpers import plan_text, tables_dir


def _shuffles(plan: str) -> int:
    return len(re.findall(r"Arguments: hashpartitioning", plan))


@pytest.fixture
def at_scale(spark):
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield TableFolder(spark, tables_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


def test_card_tiers_shuffle_bindings_cards_and_users_once(at_scale):
    t = at_scale
    plan = plan_text(cards.card_tiers(t.bindings(), t.cards(), t.issuers(), "T"))
    assert _shuffles(plan) == 3
    assert "BroadcastExchange" in plan and "BroadcastHashJoin" in plan


def test_usage_tiers_shuffle_once(at_scale):
    plan = plan_text(usage.usage_tiers(at_scale.orders(), jobs.RUN_DATE, "T"))
    assert _shuffles(plan) == 1


def test_average_spend_shuffles_for_the_join_and_the_group(at_scale):
    t = at_scale
    assert _shuffles(plan_text(spend.average_order_amount(t.order_details(), t.orders()))) == 3


def test_word_count_shuffles_once(at_scale):
    assert _shuffles(plan_text(words.word_count(at_scale.text_lines()))) == 1


def test_upsert_shuffles_store_and_patches_once_each(at_scale):
    t = at_scale
    assert _shuffles(plan_text(upsert.upsert_user_profiles(t.user_profiles(), t.user_profile_patches()))) == 2


def test_counter_joins_the_store_on_the_delta_shuffle(at_scale):
    from aerotag.operators import counter

    plan = plan_text(counter.usage_counter(at_scale.service_profiles(), at_scale.orders(), jobs.RUN_DATE))
    assert _shuffles(plan) == 2


def test_user_store_refresh_reuses_the_tag_shuffles(at_scale):
    from aerotag.plans import profile_builds

    t = at_scale
    build = profile_builds.dmp_user_profile_build(
        t.user_profiles(), t.bindings(), t.cards(), t.issuers(), t.orders(), jobs.RUN_DATE, "T"
    )
    assert _shuffles(plan_text(build)) == 5


def test_service_store_refresh_reuses_the_patch_shuffles(at_scale):
    from aerotag.plans import profile_builds

    t = at_scale
    build = profile_builds.cip_profile_build(
        t.service_profiles(), t.bindings(), t.cards(), t.issuers(), t.order_details(), t.orders(), jobs.RUN_DATE
    )
    assert _shuffles(plan_text(build)) == 11


def test_users_per_tier_needs_no_shuffle_beyond_the_tier_flags(at_scale):
    t = at_scale
    assert _shuffles(plan_text(cards.tier_user_counts(t.bindings(), t.cards(), t.issuers()))) == 3


def test_tier_list_shuffles_bindings_cards_users_and_the_tiny_issuer_lists(at_scale):
    t = at_scale
    assert _shuffles(plan_text(cards.card_tier_list(t.bindings(), t.cards(), t.issuers()))) == 4


def test_hot_keys_are_combined_before_their_shuffle(at_scale):
    t = at_scale
    for df in (
        words.word_count(t.text_lines()),
        usage.usage_tiers(t.orders(), jobs.RUN_DATE, "T"),
        cards.card_tiers(t.bindings(), t.cards(), t.issuers(), "T"),
        spend.average_order_amount(t.order_details(), t.orders()),
    ):
        plan = plan_text(df)
        assert "partial_" in plan


def test_tags_aggregate_by_hash(at_scale):
    from aerotag.operators import counter

    t = at_scale
    for df in (
        cards.card_tiers(t.bindings(), t.cards(), t.issuers(), "T"),
        usage.usage_tiers(t.orders(), jobs.RUN_DATE, "T"),
        usage.usage_count_pivot(t.orders(), jobs.RUN_DATE),
        counter.daily_usage_delta(t.orders(), jobs.RUN_DATE),
    ):
        plan = plan_text(df)
        assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_order_lines_without_a_number_skip_the_join(at_scale):
    from aerotag.operators import quarantine

    plan = plan_text(quarantine.rejected_order_details(at_scale.order_details(), at_scale.orders()))
    assert "Union" in plan and "isnotnull(order_no" in plan


def test_bindings_to_unused_cards_can_be_dropped_before_their_shuffle(at_scale, spark):
    """With Spark's Bloom filters let loose on tables as small as these."""
    t, prefix = at_scale, "spark.sql.optimizer.runtime.bloomFilter"
    job = lambda: cards.card_fallback_labels(t.bindings(), t.cards(), cards.low_card_ids())
    without = job()
    expected = sorted(without.collect())
    spark.conf.set(f"{prefix}.applicationSideScanSizeThreshold", "0")
    try:
        filtered = job()
        assert "might_contain" in plan_text(filtered) and "might_contain" not in plan_text(without)
        assert sorted(filtered.collect()) == expected
    finally:
        spark.conf.unset(f"{prefix}.applicationSideScanSizeThreshold")
