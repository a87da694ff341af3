"""How sure click-through rates are, by resampling users.

Instead of drawing users, every user gets a Poisson-distributed number of draws
in each resample, which needs no coordination between tasks.  Users who clicked
nothing only matter by how many of a cohort are drawn, and that number is
Poisson-distributed too, so only clicking users are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortcast.operators.cohorts import cohort_sizes
from cohortcast.operators.evaluation import TOP_N
from cohortcast.session import materialize

RESAMPLES = 1000


def _draws(rows: DataFrame, key: str, mean: str, resamples: int, seed: int) -> DataFrame:
    """``(key, draws)``: for each key the sum over its rows of a Poisson number
    with the row's ``mean`` in every resample.  Rows of equal ``source`` get
    equal numbers, whatever their key."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = np.unique(batch.column(key).to_numpy(zero_copy_only=False), return_inverse=True)
            sums = np.zeros((len(keys), resamples), np.int64)
            for k, source, lam in zip(at, batch.column("source").to_pylist(), batch.column(mean).to_pylist()):
                sums[k] += np.random.Generator(np.random.Philox(key=[seed, source % 2**64])).poisson(lam, resamples)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(list(sums), pa.list_(pa.int64()))],
                                             [key, "draws"])

    kind = rows.schema[key].dataType.simpleString()
    partial = rows.select(key, "source", mean).mapInArrow(draw, f"{key} {kind}, draws array<long>")
    return _added(partial, key)


def _added(partial: DataFrame, key: str) -> DataFrame:
    """The ``draws`` of equal keys added up, place by place."""
    def add(table: pa.Table) -> pa.Table:
        sums = np.stack(table.column("draws").to_numpy()).sum(axis=0)
        return pa.table({key: table.column(key).slice(0, 1), "draws": pa.array([sums], pa.list_(pa.int64()))})

    kind = partial.schema[key].dataType.simpleString()
    return partial.groupBy(key).applyInArrow(add, f"{key} {kind}, draws array<long>")


def ctr_certainty(ctr: DataFrame, reach: DataFrame, cohorts: DataFrame, clicks: DataFrame,
                  resamples: int = RESAMPLES, seed: int = 1, top_n: int = TOP_N) -> DataFrame:
    """``ctr`` (``notification_id``, ``sent``, ``clicked``, ``ctr``) with ``low``
    and ``high``, the 2.5th and 97.5th percentiles of the rate over all
    resamples, and ``top_share``, how often it is among the ``top_n`` highest.

    ``clicks`` names the clicking users of each notification; only those in a
    reached cohort count.  Ties go by notification id.
    """
    own = F.xxhash64("user_id").alias("source")
    clickers = materialize(
        clicks.select("notification_id", "user_id").distinct().join(cohorts, "user_id")
        .join(reach.select("notification_id", "cohort_id"), ["notification_id", "cohort_id"], "left_semi")
        .select("notification_id", "user_id", "cohort_id", own, F.lit(1.0).alias("mean")), "clickers")
    users = clickers.select("user_id", "cohort_id", "source", "mean").distinct()
    silent = (cohort_sizes(cohorts).join(users.groupBy("cohort_id").agg(F.count(F.lit(1)).alias("n")), "cohort_id", "left")
              .select("cohort_id", F.xxhash64("cohort_id", F.lit("silent")).alias("source"),
                      (F.col("members") - F.coalesce("n", F.lit(0))).cast("double").alias("mean")))
    drawn = materialize(_draws(users.select("cohort_id", "source", "mean").unionByName(silent), "cohort_id", "mean",
                               resamples, seed), "drawn-cohorts")
    sent = _added(reach.select("notification_id", "cohort_id").join(drawn, "cohort_id")
                  .select("notification_id", "draws"), "notification_id").withColumnRenamed("draws", "sent_draws")
    clicked = _draws(clickers, "notification_id", "mean", resamples, seed)
    rates = F.transform("sent_draws", lambda n, i: F.try_divide(F.coalesce(F.get("draws", i), F.lit(0)), n))
    resampled = materialize(sent.join(clicked, "notification_id", "left")
                            .select("notification_id", rates.alias("rates")), "resampled-rates")
    # The best of every resample; each task keeps only its own best before they meet.
    best = Window.partitionBy("resample").orderBy(F.desc("rate"), "notification_id")
    top = (resampled.select("notification_id", F.posexplode("rates").alias("resample", "rate"))
           .filter(F.col("rate").isNotNull()).withColumn("place", F.row_number().over(best))
           .filter(F.col("place") <= top_n).groupBy("notification_id").agg(F.count(F.lit(1)).alias("n")))
    known = F.array_sort(F.filter("rates", lambda x: x.isNotNull()))

    def percentile(share: float) -> F.Column:
        return F.get("known", F.floor((F.size("known") - 1) * share + 0.5).cast("int"))

    return (ctr.join(resampled.withColumn("known", known), "notification_id", "left").join(top, "notification_id", "left")
            .select("notification_id", "sent", "clicked", "ctr",
                    F.coalesce(percentile(0.025), "ctr").alias("low"), F.coalesce(percentile(0.975), "ctr").alias("high"),
                    (F.coalesce("n", F.lit(0)) / resamples).alias("top_share")))
