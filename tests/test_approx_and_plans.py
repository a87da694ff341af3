"""Sketch accuracy against exact counts, and the shape of the physical plans."""

from __future__ import annotations

import re

import pytest

from cohortcast.plans import  reports
from cohortcast.plans.campaign import Campaign
from cohortcast.sources.readers import read_table_inputs
from tests.conftest import data_dir


@pytest.mark.parametrize("approx, exact, key", [
    (reports.approx_song_listeners, reports.song_listener_counts, "song_id"),
    (reports.approx_artist_listeners, reports.artist_play_counts, "artist_id"),
])
def test_approx_listeners_within_bounds(spark, approx, exact, key):
    folder = data_dir("sf0.1")
    estimates = {r[key]: r["listeners_approx"] for r in approx(spark, folder).collect()}
    truth = {r[key]: r["listeners"] for r in exact(spark, folder).collect()}
    assert set(estimates) == set(truth)
    errors = {k: abs(estimates[k] - n) / n for k, n in truth.items()}
    assert max(errors.values()) <= 0.15
    big = [errors[k] for k, n in truth.items() if n >= 100]
    assert not big or sum(big) / len(big) <= 0.05


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    reports.notification_ctr, reports.notification_ctr_documented, reports.cohort_ctr,
    reports.membership_report, reports.recipients_report, reports.recipients_documented,
    reports.notification_audience, reports.clicks_outside_audience,
])
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, build):
    plan = physical_plan(build(spark, data_dir("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_play_scan_is_pruned_and_filtered(spark):
    df = reports.read_play_log_report(spark, data_dir("sf0.001"))
    plan = physical_plan(df)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(song_id)]" in plan
    counts = reports.song_listener_counts(spark, data_dir("sf0.001"))
    assert counts.columns == ["song_id", "plays", "listeners"]


def test_small_per_cohort_tables_are_broadcast(spark):
    plan = physical_plan(Campaign(read_table_inputs(spark, data_dir("sf0.001"))).membership_documented)
    assert "BroadcastHashJoin" in plan


def test_profile_aggregates_the_log_once(spark):
    plan = physical_plan(reports.user_listening_profile(spark, data_dir("sf0.001")))
    assert "play_log.parquet" not in plan


@pytest.mark.parametrize("build", [reports.approx_song_listeners, reports.approx_artist_listeners])
def test_sketches_are_made_after_dealing_out_the_plays(spark, build):
    plan = physical_plan(build(spark, data_dir("sf0.001")))
    assert plan.rindex("approx_count_distinct") < plan.index("Exchange")


def test_stored_plays_are_not_shuffled_again_for_their_users(spark):
    c = Campaign(read_table_inputs(spark, data_dir("sf0.001")))
    assert "Exchange" not in physical_plan(c.listening.groupBy("user_id").count())
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("cohortcast_")]
