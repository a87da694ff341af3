"""Readers, report files, the campaign job and the stored play-count table."""

from __future__ import annotations

import os
import tempfile

import pytest

from cohortcast.operators import plays as pl
from cohortcast.plans import jobs
from cohortcast.session import cluster_settings
from cohortcast.sources import readers
from tests.conftest import data_dir


def nulls_last(row):
    return tuple((v is None, v or "") for v in row)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="cohortcast-test-")


def write_lines(path: str, lines: list[str]) -> None:
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_csv_readers_take_globs_and_keep_values(spark):
    folder = scratch()
    # made-up play rows split over two files, with odd spacing and nulls
    write_lines(os.path.join(folder, "part-1.csv"), ["u1,10,s1,20260302", " u2 ,11,s2,"])
    write_lines(os.path.join(folder, "part-2.csv"), [",12,s3,20260302", "u4,,s4,20260303"])
    plays = readers.read_play_log(spark, os.path.join(folder, "part-*.csv"))
    got = sorted(plays.collect(), key=lambda r: r["played_at"] or "")
    assert [tuple(r) for r in got] == [
        ("u4", None, "s4", "20260303"), ("u1", "10", "s1", "20260302"),
        (" u2 ", "11", "s2", None), (None, "12", "s3", "20260302")]
    valid = pl.valid_plays(plays)
    rejected = pl.rejected_plays(plays)
    assert valid.count() == 3 and [r["reason"] for r in rejected.collect()] == ["null_user"]


def test_song_lines_read_as_text(spark):
    folder = scratch()
    write_lines(os.path.join(folder, "meta.txt"), ["s1,a1,a2", "s2", "", ",,", "s3,,a3,"])
    lines = readers.read_song_lines(spark, folder)
    assert sorted(r["line"] for r in lines.collect()) == sorted(
        ["s1,a1,a2", "s2", "", ",,", "s3,,a3,"])


def test_documented_job_writes_mean_ctr(spark):
    inputs = readers.read_table_inputs(spark, data_dir("sf0.001"))
    out = scratch()
    top = jobs.run_campaign(inputs, out, mode="documented", k=8)
    assert all(0.0 <= r["ctr"] <= 1.0 for r in top.collect())
    mean = spark.read.option("header", "true").csv(os.path.join(out, jobs.MEAN_CTR_DIR))
    assert mean.count() == 1


def test_merge_is_idempotent_and_order_free(spark):
    plays = readers.read_play_log(
        spark, readers.table_path(data_dir("odd"), "play_log"), "parquet")
    expected = sorted(tuple(r) for r in pl.play_counts(plays).collect())
    store = os.path.join(scratch(), "store")
    staged, days = jobs.staged_batches(plays, os.path.join(scratch(), "staging"))
    for day in reversed(days):
        assert jobs.merge_batches(spark, store, [day], staged.where(staged.batch == day), buckets=4)
    assert not jobs.merge_batches(spark, store, days[:1], staged.where(staged.batch == days[0]))
    assert sorted(tuple(r) for r in jobs.read_store(spark, store).collect()) == expected


def test_a_small_batch_leaves_other_users_files_alone(spark):
    def counts(*rows):
        return spark.createDataFrame(rows, jobs.COUNTS_SCHEMA)

    store = os.path.join(scratch(), "store")
    first = [(f"u{i}", f"s{i % 3}", 1) for i in range(200)]
    assert jobs.merge_batches(spark, store, ["day 1"], counts(*first), buckets=16)
    before = set(jobs.read_store(spark, store).inputFiles())
    # The number of buckets is the store's own from the first merge on.
    assert jobs.merge_batches(spark, store, ["day 2"], counts(("u7", "s1", 4), ("u7", "new", 2)), buckets=5)
    after = set(jobs.read_store(spark, store).inputFiles())
    assert len(before) == len(after) == 16 and len(before & after) == 15
    expected = {(u, s): n for u, s, n in first} | {("u7", "s1"): 5, ("u7", "new"): 2}
    assert {(r.user_id, r.song_id): r.play_count for r in jobs.read_store(spark, store).collect()} == expected
    # A merge without a play is recorded, too.
    assert jobs.merge_batches(spark, store, ["day 3"], counts())
    assert jobs.store_state(spark, store) == (3, ["day 1", "day 2", "day 3"])
    assert set(jobs.read_store(spark, store).inputFiles()) == after


def test_quarantine_splits_the_input_bag(spark):
    plays = readers.read_play_log(
        spark, readers.table_path(data_dir("odd"), "play_log"), "parquet")
    folder = scratch()
    rejected = jobs.quarantine_plays(plays, os.path.join(folder, "rejected"),
                                     os.path.join(folder, "valid"))
    valid = spark.read.parquet(os.path.join(folder, "valid"))
    assert rejected.where("user_id IS NOT NULL AND song_id IS NOT NULL").count() == 0
    back = valid.unionByName(rejected.drop("reason"))
    assert sorted(map(nulls_last, back.collect())) == sorted(map(nulls_last, plays.collect()))


def test_cluster_settings_clamp_partitions():
    assert cluster_settings(10 << 40, 1000)["spark.sql.shuffle.partitions"] == "10240"
    assert cluster_settings(1 << 50, 1000)["spark.sql.shuffle.partitions"] == "131072"
    assert cluster_settings(1 << 50, 1000, 5000)["spark.sql.shuffle.partitions"] == "5000"
    assert cluster_settings(1 << 20, 64)["spark.sql.shuffle.partitions"] == "128"
