"""Recommendations, similar artists, placed listeners and tuned cohorts, against
brute force.  All plays and vectors here are made up for the tests."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast import recommend
from cohortcast.operators.evaluation import mean_top_ctr
from cohortcast.sources.readers import read_table_inputs

PLAYS = "user_id string, song_id string, play_count long"
VECTORS = "{} string, features array<float>"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="cohortcast-test-")


def test_recommendations_from_the_command_line(spark):
    folder = scratch()
    out = f"{folder}/out"
    plays = [(f"u{i % 7}", "1", f"s{i // 2}", "20260302") for i in range(60)] + [(None, "1", "s1", None)]
    spark.createDataFrame(plays, "a string, b string, c string, d string").write.csv(f"{folder}/plays")
    recommend.main([f"{folder}/plays", out, "--one-file"])
    written = spark.read.parquet(f"{out}/recommendations")
    songs = {row.song_id: row.features for row in spark.read.parquet(f"{out}/song_vectors").collect()}
    users = {row.user_id: row.features for row in spark.read.parquet(f"{out}/user_vectors").collect()}
    assert written.select("user_id").distinct().count() == len(users) == 7
    heard = {(u, s) for u, _, s, _ in plays}
    for row in written.collect():
        assert (row.user_id, row.song_id) not in heard
        assert row.score == pytest.approx(float(np.dot(users[row.user_id], songs[row.song_id])), abs=1e-5)
    assert len({row.f for row in written.select(F.input_file_name().alias("f")).collect()}) == 1
    with pytest.raises(FileExistsError):
        recommend.main([f"{folder}/plays", out])
