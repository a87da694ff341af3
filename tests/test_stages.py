"""The campaign job's stages and the cohort model's reports, one by one.  The
expected rows are worked out by hand from the made-up campaign in ``fixtures``."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from cohortcast.operators import factors as fx
from cohortcast.operators.cohorts import cohort_agreement
from cohortcast.plans import jobs, models
from tests import fixtures
from tests.conftest import data_dir


def scratch() -> str:
    return tempfile.mkdtemp(prefix="cohortcast-test-")


def test_stage_reports_of_a_folder(spark):
    folder = data_dir("sf0.001")
    assert jobs.choose_cohort_artists(spark, folder).count() > 0
    assert [row.rank for row in jobs.evaluate_campaign(spark, folder).orderBy("rank").collect()] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("mode, folder", [("documented", jobs.MEAN_CTR_DIR)])
def test_any_existing_output_stops_the_job(spark, monkeypatch, mode, folder):
    out = scratch()
    os.makedirs(f"{out}/{folder}")
    monkeypatch.setattr(jobs, "learn_cohorts", None)  # training would fail
    with pytest.raises(FileExistsError):
        jobs.run_campaign(fixtures.campaign_inputs(spark), out, mode=mode)


def test_a_stop_right_after_the_cohort_table_costs_no_training(spark, monkeypatch):
    inputs, out = fixtures.campaign_inputs(spark), scratch()
    write = jobs.write_cohort_table

    def stopped(*args):
        write(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(jobs, "write_cohort_table", stopped)
    with pytest.raises(KeyboardInterrupt):
        jobs.run_campaign(inputs, out, k=3)
    monkeypatch.setattr(jobs, "learn_cohorts", None)
    assert jobs.run_campaign(inputs, out, k=3, save_mode="overwrite").count() == 5


def test_agreement_over_a_single_user(spark):
    one = spark.createDataFrame([("u", 1)], "user_id string, cohort_id int")
    row = cohort_agreement(one, one).first()
    assert row.users == 1 and row.adjusted_rand_index is None


def test_members_of_all_cohorts_are_all_users(spark):
    folder = data_dir("sf0.001")
    centres = models.cohort_centres(spark, folder).collect()
    users = models._counts(spark, folder).select("user_id").distinct().count()
    assert sum(row.members for row in centres) == users and all(row.members > 0 for row in centres)


def test_costs_of_a_sweep_belong_to_one_set_of_vectors(spark, monkeypatch):
    random = np.random.default_rng(8)
    points = random.normal(size=(400, 3))
    scaled = spark.createDataFrame([(f"u{i}", p.tolist()) for i, p in enumerate(points)],
                                   "user_id string, scaled array<double>").cache()
    monkeypatch.setattr(models, "als_user_factors", lambda *_: None)
    monkeypatch.setattr(models, "scale_factors", lambda *_: scaled)
    costs = {row.k: row.wssse for row in models.k_sweep_wssse(spark, "").collect()}
    assert sorted(costs) == sorted(fx.K_SWEEP)
    for k, cost in costs.items():
        centres = np.array(fx.fit_kmeans(scaled, "scaled", k=k).clusterCenters())
        assert cost == pytest.approx(((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
