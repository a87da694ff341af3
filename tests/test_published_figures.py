"""A published CTR report, the specification's examples, and layout independence."""

from __future__ import annotations

import tempfile

from cohortcast.operators import evaluation as ev
from cohortcast.plans.campaign import Campaign
from cohortcast.sources.readers import CampaignInputs
from tests import fixtures

# The legacy job's saved CTR report: notification, users sent to, click rows
# and the CTR it printed, in its order.
PUBLISHED = [
    ("9661", 157, 101, "0.643312101910828"),
    ("9667", 2638, 653, "0.24753601213040183"),
    ("9692", 1214, 256, "0.21087314662273476"),
    ("9700", 1214, 117, "0.09637561779242175"),
    ("9707", 2071, 179, "0.08643167551907291"),
]


def test_specification_examples(spark):
    # 10 of 100 users click: 0.1; two of four: 0.5
    df = spark.createDataFrame([("a", 100, 10), ("b", 4, 2)],
                               "notification_id string, sent long, clicked long")
    got = {r["notification_id"]: r["ctr"] for r in ev.notification_ctr(
        df.select("notification_id", "sent"), df.select("notification_id", "clicked")).collect()}
    assert got == {"a": 0.1, "b": 0.5}


def test_results_do_not_depend_on_input_partitioning(spark):
    inputs = fixtures.campaign_inputs(spark)
    shuffled = CampaignInputs(inputs.plays.repartition(7), inputs.song_lines.repartition(3),
                              inputs.notification_artists.repartition(5),
                              inputs.clicks.repartition(4))
    for build in (lambda c: c.ctr, lambda c: c.ctr_documented, lambda c: c.membership,
                  lambda c: c.recipients):
        a = build(Campaign(inputs, fixtures.cohorts(spark))).collect()
        b = build(Campaign(shuffled, fixtures.cohorts(spark))).collect()
        key = lambda r: tuple((v is None, str(v)) for v in r)
        assert sorted(a, key=key) == sorted(b, key=key)
