"""Reports on logged pushes, the input check and cohort stability."""

from __future__ import annotations

import pytest
from cohortcast.plans import delivery as d
from cohortcast.plans import jobs, models
from tests.conftest import assert_matches_sql, data_dir

CASES = {
    "delivery_report_job": (d.delivery_report_job, d.DELIVERY_REPORT_SQL),
    "targeting_uplift": (d.targeting_uplift, d.TARGETING_UPLIFT_SQL),
    "push_fatigue": (d.push_fatigue, d.PUSH_FATIGUE_SQL),
    "artist_cohort_reach": (d.artist_cohort_reach, d.ARTIST_COHORT_REACH_SQL),
    "push_conversion_job": (d.push_conversion_job, d.PUSH_CONVERSION_SQL),
    "push_churn": (d.push_churn, d.PUSH_CHURN_SQL),
    "campaign_preflight": (jobs.campaign_preflight, jobs.CAMPAIGN_PREFLIGHT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    build, sql = CASES[name]
    assert_matches_sql(build(spark, data_dir(folder)), data_dir(folder), sql)


def test_conversion_job_stops_on_an_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        d.conversion_job(spark, "missing", "missing", "missing", "missing", str(tmp_path))


def test_delivery_job_stops_on_an_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        d.delivery_job(spark, "missing", "missing", "missing", str(tmp_path))


def test_cohort_stability_is_one_row(spark):
    row, = models.cohort_stability(spark, data_dir("sf0.001")).collect()
    assert row.users > 0 and -1 <= row.ari <= 1
