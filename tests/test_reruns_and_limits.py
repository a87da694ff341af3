"""Reruns into used folders, inputs without usable rows, and sizes that grow."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortcast.operators import evaluation as ev
from cohortcast.operators import factors as fx
from cohortcast.operators import plays as pl
from cohortcast.plans import jobs, models
from cohortcast.streaming import counts as streaming

PLAY = "user_id string, played_at string, song_id string, play_date string"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="reruns-")


def plays(spark, *rows):
    """Made-up plays as (user, song, day)."""
    return spark.createDataFrame([(u, "1", s, d) for u, s, d in rows], PLAY)


def stored(spark, folder):
    return {(r.user_id, r.song_id): r.play_count for r in jobs.read_store(spark, folder).collect()}


def test_cohorts_are_used_again_only_by_the_same_run(spark):
    log = plays(spark, *((f"u{i}", f"s{i % 7}", "20260302") for i in range(40)))
    counts, out = pl.play_counts(log).cache(), scratch()
    jobs.cohort_table(counts, out, False, k=3)
    files = sorted(os.listdir(f"{out}/cohorts"))
    jobs.cohort_table(counts, out, False, k=3)
    assert sorted(os.listdir(f"{out}/cohorts")) == files
    for other in ((counts, True, 3, 1), (counts, False, 4, 1), (counts, False, 3, 2),
                  (counts.where("user_id < 'u2'"), False, 3, 1)):
        with pytest.raises(FileExistsError):
            jobs.cohort_table(other[0], out, *other[1:])
    half = counts.where("user_id < 'u2'")
    assert jobs.cohort_table(half, out, False, 3, 1, "overwrite").count() == half.count()


def test_a_day_is_applied_once_whatever_the_other_days_are(spark):
    store = scratch()
    jobs.merge_play_counts(plays(spark, ("u", "s", "20260302")), store)
    jobs.merge_play_counts(plays(spark, ("u", "s", "20260302"), ("u", "s", None), ("u", "t", "")), store)
    assert stored(spark, store) == {("u", "s"): 2, ("u", "t"): 1}
    assert len(jobs._committed_versions(spark, store)) == 2


def test_many_plays_of_one_listener_are_spread_over_tasks(spark):
    rows = spark.createDataFrame([("n", "u", "a", 3_000_001), ("n", "v", "a", 0)],
                                 "notification_id string, user_id string, artist_id string, n long")
    sizes = (ev.repeat_rows(rows, "n").groupBy(F.spark_partition_id()).count()
             .select("count").toPandas()["count"])
    assert sizes.sum() == 3_000_001 and len(sizes) > 1


def test_stream_reads_its_own_table_only(spark):
    folder = scratch()
    plays(spark, ("u", "s", "20260302")).coalesce(1).write.parquet(f"{folder}/written")
    part = next(f for f in os.listdir(f"{folder}/written") if f.endswith(".parquet"))
    for name in ("play_log.parquet", "play_log.parquet.old"):
        shutil.copy(f"{folder}/written/{part}", f"{folder}/{name}")
    assert [r.play_count for r in streaming.play_counts_streaming(spark, folder).collect()] == [1]


def test_a_broken_sink_is_an_error(spark):
    folder = scratch()
    os.makedirs(f"{folder}/batch=0")
    with open(f"{folder}/batch=0/part-0.parquet", "w") as file:
        file.write("made up: no Parquet file")
    with pytest.raises(Exception):
        streaming.read_play_counts(spark, folder).collect()
    assert streaming.read_play_counts(spark, f"{folder}/none").count() == 0


def test_models_without_a_usable_row(spark):
    learned = models.learn_cohorts(pl.play_counts(plays(spark, (None, "s", "20260302"))))
    assert learned.cohorts.columns == ["user_id", "cohort_id"] and learned.cohorts.count() == 0
    none = spark.createDataFrame([(1, None)], "vec_id int, embedding array<float>")
    usable, dims = fx.usable_vectors(none, "embedding")
    assert fx.standardize(usable, "embedding", dims).count() == 0


def test_sizes_follow_the_data(spark):
    assert fx.als_blocks(1000, 8) == 8 < fx.als_blocks(10**9, 8) < fx.als_blocks(10**11, 8)
    with pytest.raises(ValueError):
        fx.fit_kmeans(spark.createDataFrame([([1.0],)], "x array<double>"), "x", k=1)


def test_an_impossible_play_date_is_no_cut_off(spark):
    clicks = spark.createDataFrame([("n", "u", "20260401")],
                                   "notification_id string, user_id string, click_date string")
    log = plays(spark, ("u", "s", "20260329"), ("u", "s", "99999999"))
    assert ev.clicks_after_plays(clicks, log).count() == 1
