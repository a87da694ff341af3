"""The small campaign with fixed cohorts, in both readings."""

from __future__ import annotations

import pytest

from cohortcast.operators import evaluation as ev
from cohortcast.operators import targeting as tg
from cohortcast.plans.campaign import Campaign
from tests import fixtures


@pytest.fixture(scope="module")
def campaign(spark):
    return Campaign(fixtures.campaign_inputs(spark), fixtures.cohorts(spark))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def _order(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def test_affinity_counts_plays_and_credits_each_duet_artist(campaign):
    assert rows(campaign.affinity, "cohort_id", "artist_id", "plays") == [
        (0, "a1", 5), (0, "a2", 1), (1, "a1", 2), (2, "a1", 1), (2, "a2", 1),
        (2, "a3", 2), (3, "a4", 1), (3, "a5", 1)]


def test_top_artists_and_targets(campaign):
    assert rows(campaign.tops, "cohort_id", "artist_id", "plays") == [
        (0, "a1", 5), (1, "a1", 2), (2, "a3", 2), (3, "a4", 1)]
    # one cohort per artist: cohort 1 loses a1 to cohort 0
    assert rows(campaign.targets, "cohort_id", "artist_id", "plays") == [
        (0, "a1", 5), (2, "a3", 2), (3, "a4", 1)]


def test_compat_ctr(campaign):
    got = {r["notification_id"]: (r["sent"], r["clicked"], r["ctr"])
           for r in campaign.ctr.collect()}
    assert got["n1"][:2] == (3, 2) and got["n1"][2] == pytest.approx(2 / 3)
    assert got["n2"] == (2, 3, 1.5)          # repeated clicks can push ctr over 1
    assert got["n3"] == (1, None, None)      # phantom send of an unrouted notification
    assert got["n4"] == (1, None, None)
    assert got["n6"] == (4, 1, 0.25)
    assert set(got) == {"n1", "n2", "n3", "n4", "n6"}


def test_documented_ctr(campaign):
    got = {r["notification_id"]: (r["sent"], r["clicked"], r["ctr"])
           for r in campaign.ctr_documented.collect()}
    assert got == {"n1": (4, 3, 0.75), "n2": (1, 1, 1.0), "n4": (1, 0, 0.0),
                   "n6": (5, 1, 0.2)}


def test_top_five_order_and_mean(campaign):
    assert [r["notification_id"] for r in campaign.top.orderBy("rank").collect()] == [
        "n2", "n1", "n6", "n3", "n4"]
    assert [r["notification_id"] for r in campaign.top_documented.orderBy("rank").collect()] == [
        "n2", "n1", "n6", "n4"]
    compat = ev.mean_top_ctr(campaign.top).first()
    documented = ev.mean_top_ctr(campaign.top_documented).first()
    assert compat["notifications"] == 3 and compat["mean_ctr"] == pytest.approx(0.805556, abs=1e-6)
    assert documented["notifications"] == 4 and documented["mean_ctr"] == pytest.approx(0.4875)
    pooled = ev.pooled_top_ctr(campaign.top_documented).first()
    assert (pooled["sent"], pooled["clicked"]) == (11, 5)


def test_membership_both_readings(campaign):
    compat = rows(campaign.membership, "cohort_id", "artist_id", "user_id")
    assert compat == [(0, "a1", "u1"), (0, "a1", "u2"), (2, "a3", "u4"), (3, "a4", "u6")]
    documented = rows(campaign.membership_documented, "cohort_id", "artist_id", "user_id")
    assert documented == sorted(compat + [(0, "a1", "u5"), (1, "a1", "u3")], key=_order)


def test_recipients_compat_counts(campaign):
    per_notification = {}
    nulls = {}
    for r in campaign.recipients.collect():
        per_notification[r["notification_id"]] = per_notification.get(r["notification_id"], 0) + 1
        if r["user_id"] is None:
            assert r["artist_id"] is None
            nulls[r["notification_id"]] = nulls.get(r["notification_id"], 0) + 1
    assert per_notification == {"n1": 6, "n2": 5, "n3": 1, "n4": 2, "n6": 10}
    assert nulls == {"n2": 1, "n3": 1}


def test_recipients_documented(campaign):
    got = {}
    for r in campaign.recipients_documented.collect():
        got.setdefault(r["notification_id"], []).append(r["user_id"])
    assert {k: sorted(v) for k, v in got.items()} == {
        "n1": ["u1", "u2", "u3", "u5"], "n2": ["u4"], "n4": ["u6"],
        "n6": ["u1", "u2", "u3", "u4", "u5"]}


def test_cohort_ctr_sums_to_notification_ctr(campaign):
    assert rows(campaign.cohort_ctr, "notification_id", "cohort_id", "sent", "clicked") == [
        ("n1", 0, 3, 2), ("n1", 1, 1, 1), ("n2", 2, 1, 1), ("n4", 3, 1, 0),
        ("n6", 0, 3, 1), ("n6", 1, 1, 0), ("n6", 2, 1, 0)]


def test_duplicate_clicks_change_nothing_documented(spark, campaign):
    doubled = fixtures.campaign_inputs(spark)
    doubled = type(doubled)(doubled.plays, doubled.song_lines, doubled.notification_artists,
                            doubled.clicks.unionByName(doubled.clicks))
    again = Campaign(doubled, fixtures.cohorts(spark))
    assert rows(again.ctr_documented, "notification_id", "sent", "clicked") == rows(
        campaign.ctr_documented, "notification_id", "sent", "clicked")
    for r in again.ctr_documented.collect():
        assert 0.0 <= r["ctr"] <= 1.0


def test_routes_audience_and_unrouted(campaign):
    assert rows(campaign.routes, "notification_id", "cohort_id") == sorted(
        [("n1", 0), ("n2", 2), ("n2", None), ("n3", None), ("n4", 3), ("n6", 0), ("n6", 2)],
        key=_order)
    audience = tg.notification_audience(campaign.reach, campaign.cohorts, members_per_part=1)
    assert audience.count() == 11
    assert audience.select("notification_id", "user_id").distinct().count() == 11
    unrouted = tg.unrouted_notification_artists(
        campaign.inputs.notification_artists, campaign.tops)
    assert rows(unrouted, "notification_id", "artist_id") == [("n2", "a9"), ("n3", "a9")]


def test_clicks_outside_audience(campaign):
    out = ev.clicks_outside_audience(campaign.valid_clicks_documented, campaign.reach,
                                     campaign.cohorts)
    assert rows(out, "notification_id", "outside_clicks", "outside_users") == [("n1", 1, 1)]


def test_merged_audiences(campaign):
    merged = tg.merged_artist_audiences(campaign.tops, campaign.cohorts)
    assert rows(merged, "artist_id", "cohorts", "users") == [
        ("a1", 2, 4), ("a3", 1, 1), ("a4", 1, 1)]


def test_valid_clicks_readings(campaign):
    assert campaign.valid_clicks.count() == 8           # null date dropped
    assert campaign.valid_clicks_documented.count() == 9
