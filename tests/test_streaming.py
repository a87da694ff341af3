"""Streaming counts: final totals equal the batch result, and a restart from
the checkpoint neither loses nor double counts rows."""

from __future__ import annotations

import os
import tempfile

from cohortcast.operators import plays as pl
from cohortcast.plans.campaign import Campaign
from cohortcast.sources.readers import CLICK_SCHEMA, PLAY_SCHEMA
from cohortcast.streaming import counts as sc
from tests import fixtures


def arrive(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_play_counts_survive_a_restart(spark):
    work = tempfile.mkdtemp(prefix="cohortcast-stream-")
    source = os.path.join(work, "in")
    rows = fixtures.PLAYS
    arrive(spark, rows[:7], PLAY_SCHEMA, source, "day1")
    stream = sc.read_stream(spark, source + "/*", PLAY_SCHEMA)
    sc.stream_play_counts(stream, f"{work}/sink", f"{work}/ck")
    # the query stops; more files arrive, including a repeat of earlier rows
    arrive(spark, rows[7:] + rows[:2], PLAY_SCHEMA, source, "day2")
    stream = sc.read_stream(spark, source + "/*", PLAY_SCHEMA)
    sc.stream_play_counts(stream, f"{work}/sink", f"{work}/ck")
    sc.stream_play_counts(stream, f"{work}/sink", f"{work}/ck")   # nothing new: no change
    expected = pl.play_counts(spark.createDataFrame(rows + rows[:2], PLAY_SCHEMA))
    got = sc.read_play_counts(spark, f"{work}/sink")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_click_counts_and_live_ctr_match_batch(spark):
    work = tempfile.mkdtemp(prefix="cohortcast-stream-")
    source = os.path.join(work, "in")
    inputs = fixtures.campaign_inputs(spark)
    clicks = fixtures.CLICKS
    arrive(spark, clicks[:4], CLICK_SCHEMA, source, "a")
    stream = sc.read_stream(spark, source + "/*", CLICK_SCHEMA)
    sc.stream_click_counts(stream, inputs.notification_artists, f"{work}/sink", f"{work}/ck")
    campaign = Campaign(inputs, fixtures.cohorts(spark))
    sc.stream_clickers(stream, campaign, f"{work}/ctr_sink", f"{work}/ctr_ck")
    arrive(spark, clicks[4:], CLICK_SCHEMA, source, "b")
    stream = sc.read_stream(spark, source + "/*", CLICK_SCHEMA)
    sc.stream_click_counts(stream, inputs.notification_artists, f"{work}/sink", f"{work}/ck")
    sc.stream_clickers(stream, campaign, f"{work}/ctr_sink", f"{work}/ctr_ck")
    counts = {r["notification_id"]: (r["clicks"], r["clickers"])
              for r in sc.read_click_counts(spark, f"{work}/sink").collect()}
    assert counts == {"n1": (5, 4), "n2": (3, 1), "n6": (1, 1)}
    live = sorted(tuple(r) for r in sc.read_live_ctr(spark, campaign, f"{work}/ctr_sink").collect())
    assert live == sorted(tuple(r) for r in campaign.ctr_documented.collect())


def test_totals_survive_a_stop_within_a_compaction(spark):
    work = tempfile.mkdtemp(prefix="cohortcast-stream-")
    source, sink = os.path.join(work, "in"), f"{work}/sink"

    def totals():
        return sorted(tuple(r) for r in sc.read_play_counts(spark, sink).collect())

    def expected(rows):
        return sorted(tuple(r) for r in pl.play_counts(spark.createDataFrame(rows, PLAY_SCHEMA)).collect())

    seen = []
    for day, rows in enumerate((fixtures.PLAYS[:7], fixtures.PLAYS[7:], fixtures.PLAYS[:3], fixtures.PLAYS[2:9])):
        arrive(spark, rows, PLAY_SCHEMA, source, f"day{day}")
        seen += rows
        sc.stream_play_counts(sc.read_stream(spark, source + "/*", PLAY_SCHEMA), sink, f"{work}/ck", compact_every=2)
        assert totals() == expected(seen)
    assert {"compacted=1", "compacted=3"} <= set(os.listdir(sink))
    # Only the newest compaction is read.
    assert all("compacted=3" in name for name in sc.written_rows(spark, sink, sc.PLAY_COUNTS).inputFiles())
    # A compaction that stopped before its end has no success marker.
    os.rename(f"{sink}/compacted=3/_SUCCESS", f"{work}/marker")
    assert totals() == expected(seen)
    sc.compact(spark, sink, sc.read_play_counts)
    assert os.path.exists(f"{sink}/compacted=3/_SUCCESS") and totals() == expected(seen)


def test_compacted_clickers_are_not_repeated(spark):
    work = tempfile.mkdtemp(prefix="cohortcast-stream-")
    for batch, user in enumerate("ab"):
        spark.createDataFrame([("n", user)], sc.CLICKERS).write.parquet(f"{work}/batch={batch}")
        sc.compact(spark, work, sc.read_clickers)
    assert sorted(tuple(r) for r in sc.read_clickers(spark, work).collect()) == [("n", "a"), ("n", "b")]
    assert sc.read_clickers(spark, f"{work}/missing").count() == 0
