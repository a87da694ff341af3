"""Decayed play counts and intervals of click-through rates.  All plays, users
and clicks here are made up for the tests."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from cohortcast.operators.certainty import ctr_certainty
from cohortcast.operators.evaluation import notification_ctr_documented
from cohortcast.plans import decay, reports
from cohortcast.sources.readers import PLAY_SCHEMA
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decayed_counts_match_sql(spark, folder):
    assert_matches_sql(decay.decayed_play_counts(spark, data_dir(folder)), data_dir(folder),
                       decay.DECAYED_PLAY_COUNTS_SQL)


def test_days_in_any_order_and_twice(spark):
    store = tempfile.mkdtemp(prefix="cohortcast-test-")
    days = ["20260329", "20260322", "20260401", "20260315", "20260230", "2026033", None]
    plays = spark.createDataFrame([("u", "1", "s", day) for day in days], PLAY_SCHEMA)
    counts = decay.daily_counts(plays)

    def stored():
        return [tuple(row) for row in decay.decayed_counts(spark, store).collect()]

    assert stored() == []
    assert [decay.apply_day(counts, store, day) for day in ("20260322", "20260401", "20260329")] == [True] * 3
    assert not decay.apply_day(counts, store, "20260322")
    assert stored() == [("u", "s", 1.5)]
    assert decay.apply_day(counts, store, "20260315") and stored() == [("u", "s", 1.75)]
    decay.move_reference(spark, store, "20260405")
    assert stored()[0][2] == pytest.approx(1.75 / 2 + 0.5 ** (4 / 7))


def test_intervals_cover_plain_resampling(spark):
    random = np.random.default_rng(5)
    users = [(f"u{i}", i % 3) for i in range(900)]
    reach = [("n1", 0), ("n1", 1), ("n2", 1), ("n3", 2), ("n4", 2), ("n5", 0), ("n6", 0), ("n7", 1)]
    share = {"n1": 0.3, "n2": 0.32, "n3": 0.1, "n4": 0.5, "n5": 0.31, "n6": 0.0, "n7": 0.29}
    clicks = [(n, u, None) for n, c in reach for u, own in users if own == c and random.random() < share[n]]
    clicks += clicks[:50] + [("n3", "u0", None), ("n4", "stranger", None)]  # repeats, and users not reached
    cohorts = spark.createDataFrame(users, "user_id string, cohort_id int")
    reached = spark.createDataFrame([(*row, "a") for row in reach], "notification_id string, cohort_id int, artist_id string")
    clicked = spark.createDataFrame(clicks, "notification_id string, user_id string, click_date string")
    ctr = notification_ctr_documented(reached, cohorts, clicked)
    found = {row.notification_id: row for row in ctr_certainty(ctr, reached, cohorts, clicked).collect()}

    draws = random.multinomial(900, np.full(900, 1 / 900), 4000)
    names = sorted(share)
    rates = []
    for n in names:
        audience = np.array([(n, c) in reach for _, c in users])
        did = np.array([(n, u, None) in set(clicks) for u, _ in users]) & audience
        rates.append(draws[:, did].sum(axis=1) / draws[:, audience].sum(axis=1))
    rates = np.array(rates)
    best = np.argsort(-rates, axis=0, kind="stable")[:5]
    for i, n in enumerate(names):
        row = found[n]
        assert 0 <= row.low <= row.ctr <= row.high <= 1
        if share[n]:
            assert 0.005 <= (rates[i] <= row.low).mean() <= 0.06 and 0.005 <= (rates[i] >= row.high).mean() <= 0.06
        assert row.top_share == pytest.approx((best == i).any(axis=0).mean(), abs=0.08)


def test_certainty_of_the_smallest_campaign(spark):
    rows = reports.ctr_certainty(spark, data_dir("sf0.001")).collect()
    assert rows and sum(row.top_share for row in rows) <= 5.001
    assert all(0 <= row.low <= row.high <= 1 for row in rows)
