"""Taste vectors, scaling, nearest centres and k-means, checked by their
properties and against brute force (the values of a fit are not fixed)."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cohortcast.operators import factors as fx
from cohortcast.operators import indexing as ix
from cohortcast.operators import plays as pl
from cohortcast.plans import models
from cohortcast.sources.readers import PLAY_SCHEMA
from tests.conftest import data_dir


def test_standardize_example(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [3.0, 5.0])],
                               "id int, v array<double>")
    got = {r["id"]: r["scaled"] for r in fx.standardize(df, "v", 2).collect()}
    assert got == {1: [-1.0, 0.0], 2: [0.0, 0.0], 3: [1.0, 0.0]}


def test_standardize_single_row_gives_zero(spark):
    df = spark.createDataFrame([(1, [4.0, 5.0])], "id int, v array<double>")
    assert fx.standardize(df, "v", 2).first()["scaled"] == [0.0, 0.0]


def test_nearest_centre_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(200, 4))
    centres = rng.normal(size=(6, 4))
    centres[5] = centres[2]          # an exact tie: the smaller id must win
    pdf = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)],
                                "pid int, v array<double>")
    cdf = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                "centre_id long, centre array<double>")
    got = {r["pid"]: (r["centre_id"], r["distance"])
           for r in fx.nearest_centre(pdf, "v", cdf).collect()}
    for i, p in enumerate(points):
        d = np.sqrt(((centres - p) ** 2).sum(axis=1))
        assert got[i][0] == int(np.argmin(d)) and got[i][1] == pytest.approx(d.min())
    assert 5 not in {c for c, _ in got.values()}


def test_nearest_centre_without_centres_is_empty(spark):
    pdf = spark.createDataFrame([(1, [0.0])], "pid int, v array<double>")
    cdf = spark.createDataFrame([], "centre_id long, centre array<double>")
    assert fx.nearest_centre(pdf, "v", cdf).count() == 0


def test_kmeans_returns_fewer_centres_than_k_for_few_points(spark):
    df = spark.createDataFrame([("a", [0.0, 0.0]), ("b", [5.0, 5.0]), ("c", [9.0, 0.0])],
                               "user_id string, scaled array<double>")
    model = fx.fit_kmeans(df, "scaled", k=240, seed=1)
    assert len(model.clusterCenters()) == 3
    cohorts = fx.assign_cohorts(df, fx.model_centres(model, spark))
    assert cohorts.select("cohort_id").distinct().count() == 3


def planted_plays(seed: int):
    """Three made-up groups of 20 listeners, each playing its own ten songs
    5-10 times and one stray song once."""
    rng = random.Random(seed)
    rows = []
    for g in range(3):
        for u in range(20):
            user = f"g{g}u{u:02d}"
            for s in range(10):
                rows += [(user, "0", f"g{g}s{s}", "20260302")] * rng.randint(5, 10)
            stray = rng.choice([x for x in range(3) if x != g])
            rows.append((user, "0", f"g{stray}s{rng.randrange(10)}", "20260302"))
    return rows


def test_implicit_cohorts_recover_planted_groups(spark):
    counts = pl.play_counts(spark.createDataFrame(planted_plays(1), PLAY_SCHEMA))
    users = ix.user_index(counts)
    triples = ix.rating_triples(counts, users, ix.song_index(counts))
    model = fx.fit_als(triples, rank=3, implicit=True, seed=1)
    factors = fx.user_factors(model, users)
    scaled = fx.standardize(factors, "features", 3)
    km = fx.fit_kmeans(scaled, "scaled", k=3, seed=1)
    cohorts = fx.assign_cohorts(scaled, fx.model_centres(km, spark)).collect()
    groups = {}
    for r in cohorts:
        groups.setdefault(r["user_id"][:2], set()).add(r["cohort_id"])
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 3


def test_explicit_factors_beat_the_mean_predictor(spark):
    counts = pl.play_counts(spark.createDataFrame(planted_plays(2), PLAY_SCHEMA))
    users = ix.user_index(counts)
    songs = ix.song_index(counts)
    triples = ix.rating_triples(counts, users, songs)
    model = fx.fit_als(triples, implicit=False, seed=1)
    scored = model.transform(triples).select("rating", "prediction").toPandas()
    rmse = float(np.sqrt(((scored.prediction - scored.rating) ** 2).mean()))
    baseline = float(np.sqrt(((scored.rating - scored.rating.mean()) ** 2).mean()))
    assert rmse < baseline
    factors = fx.user_factors(model, users)
    assert factors.count() == users.count()
    assert all(len(r["features"]) == 10 for r in factors.collect())


@pytest.mark.parametrize("implicit", [False, True])
def test_factors_cover_every_user_on_the_tables(spark, implicit):
    counts = models._counts(spark, data_dir("sf0.001"))
    factors = models.learn_factors(counts, implicit=implicit)
    users = counts.select("user_id").distinct().count()
    assert factors.count() == users == factors.select("user_id").distinct().count()
    row = factors.first()
    assert len(row["features"]) == 10 and all(np.isfinite(row["features"]))


def test_learned_cohorts_on_the_tables(spark):
    counts = models._counts(spark, data_dir("sf0.001"))
    learned = models.learn_cohorts(counts, k=8)
    cohorts = learned.cohorts.collect()
    assert len(cohorts) == len({r["user_id"] for r in cohorts}) == counts.select(
        "user_id").distinct().count()
    assert all(0 <= r["cohort_id"] < 8 for r in cohorts)
    scaled = learned.scaled.toPandas()
    matrix = np.array(scaled.scaled.tolist())
    assert np.allclose(matrix.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(matrix.std(axis=0, ddof=1), 1, atol=1e-9)
    # every user sits at its nearest centre
    centres = {r["cohort_id"]: np.array(r["centre"]) for r in learned.centres.collect()}
    by_user = dict(zip(scaled.user_id, matrix))
    for r in cohorts:
        v = by_user[r["user_id"]]
        best = min(centres, key=lambda c: (float(((centres[c] - v) ** 2).sum()), c))
        assert best == r["cohort_id"]


def test_within_cluster_cost_is_the_sum_of_squared_distances(spark):
    df = spark.createDataFrame([("a", [0.0]), ("b", [2.0]), ("c", [10.0])],
                               "user_id string, scaled array<double>")
    centres = spark.createDataFrame([(0, [1.0]), (1, [10.0])], fx.CENTRE_SCHEMA)
    assert fx.within_cluster_cost(df, centres).first()["wssse"] == pytest.approx(2.0)


def test_usable_vectors_keep_the_common_length(spark):
    df = spark.createDataFrame(
        [(1, [1.0, 2.0]), (2, [1.0, None]), (3, None), (4, [1.0]), (5, [3.0, 4.0]), (6, [1.0])],
        "vec_id long, embedding array<double>")
    vectors, dims = fx.usable_vectors(df, "embedding")
    assert dims == 2 and sorted(r["vec_id"] for r in vectors.collect()) == [1, 5]


def test_implicit_factors_rank_played_songs_above_unplayed(spark):
    counts = models._counts(spark, data_dir("sf0.01"))
    users = ix.user_index(counts)
    songs = ix.song_index(counts)
    model = fx.fit_als(ix.rating_triples(counts, users, songs), implicit=True, seed=1)
    uf = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    sf = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    song_ids = sorted(sf)
    item_matrix = np.array([sf[s] for s in song_ids])
    played = {}
    for r in ix.rating_triples(counts, users, songs).collect():
        played.setdefault(r["user_index"], set()).add(r["song_index"])
    eligible = [u for u, s in played.items() if len(s) >= 5]
    better = 0
    for u in eligible:
        scores = item_matrix @ uf[u]
        mask = np.array([s in played[u] for s in song_ids])
        if scores[mask].mean() > scores[~mask].mean():
            better += 1
    assert eligible and better / len(eligible) >= 0.8


def test_vectors_of_large_logs_go_to_few_blocks():
    assert [fx.als_blocks(n, 12) for n in (1_000_000, 10_000_000, 100_000_000, 360_000_000)] == [12, 3, 3, 6]


def test_stored_counts_are_joined_by_user_where_they_lie(spark):
    log = spark.createDataFrame([("u", "1", "s", "20260302"), ("u", "2", "s", "20260302"), (None, "3", "s", "20260302"),
                                 ("v", "4", "t", None)], PLAY_SCHEMA)
    counts = pl.play_counts_by_user(log)
    assert sorted(map(tuple, counts.collect())) == [("u", "s", 2), ("v", "t", 1)]
    sums = pl.user_song_counts(counts)
    assert "Exchange" not in sums._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, sums.collect())) == [("u", 2, 1), ("v", 1, 1)]


def test_both_feedbacks_are_learned_from_one_table_of_ratings(spark, monkeypatch):
    made, inner = [], ix.rating_triples
    monkeypatch.setattr(ix, "rating_triples", lambda *tables: made.append(1) or inner(*tables))
    assert models.cohort_model_agreement(spark, data_dir("sf0.001")).first()["users"] > 0
    assert len(made) == 1
