"""Play counts in which recent plays weigh more, kept in a stored table.

The store has one part per play day with that day's plain counts.  A play's
weight only depends on how many days lie between it and the reference day, so
the parts can be added in any order and the reference day can move without
touching them.  A day is applied when its part is completely written; it is
then never written again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import plays as pl
from cohortcast.session import materialize, new_work_dir
from cohortcast.sources import fs
from cohortcast.sources.readers import read_play_log, table_path

#: Days after which a play weighs half as much.
HALF_LIFE = 7
REFERENCE_DAY = "20260329"
_REFERENCE = "_reference.json"
_COUNTS = "user_id string, song_id string, play_count long"


def daily_counts(plays: DataFrame) -> DataFrame:
    """``(day, user_id, song_id, play_count)`` of the valid plays whose date is a
    calendar day written as eight digits."""
    is_day = F.col("play_date").rlike(r"\A[0-9]{8}\z") & F.try_to_timestamp(
        "play_date", F.lit("yyyyMMdd")).isNotNull()
    return (pl.valid_plays(plays).where(is_day).groupBy(F.col("play_date").alias("day"), "user_id", "song_id")
            .agg(F.count(F.lit(1)).alias("play_count")))


def applied_days(spark: SparkSession, store: str) -> list[str]:
    """The days whose counts are completely in the store."""
    names = [name.removeprefix("day=") for name in fs.list_names(spark, store) if name.startswith("day=")]
    return [day for day in names if fs.committed(spark, f"{store}/day={day}")]


def apply_day(counts: DataFrame, store: str, day: str) -> bool:
    """Add one day of ``daily_counts`` to the store.  Returns False, and changes
    nothing, when the day was applied before; a part that a stopped run left
    unfinished is replaced."""
    path = f"{store}/day={day}"
    if fs.committed(counts.sparkSession, path):
        return False
    (counts.where(F.col("day") == day).select("user_id", "song_id", "play_count")
     .write.mode("overwrite").parquet(path))
    return True


def move_reference(spark: SparkSession, store: str, day: str) -> None:
    """Make ``day`` (``yyyyMMdd``) the store's reference day."""
    fs.write_text(spark, f"{store}/{_REFERENCE}", json.dumps(day))


def decayed_counts(spark: SparkSession, store: str, half_life: float = HALF_LIFE) -> DataFrame:
    """``(user_id, song_id, weighted_plays)``: the stored plays up to the
    reference day, one on that day weighing 1."""
    reference = json.loads(fs.read_text(spark, f"{store}/{_REFERENCE}") or json.dumps(REFERENCE_DAY))
    days = [day for day in applied_days(spark, store) if day <= reference]
    if not days:
        return spark.createDataFrame([], "user_id string, song_id string, weighted_plays double")
    parts = (spark.read.schema(f"{_COUNTS}, day string").option("basePath", store)
             .parquet(*(f"{store}/day={day}" for day in days)))
    age = F.date_diff(F.to_date(F.lit(reference), "yyyyMMdd"), F.to_date("day", "yyyyMMdd"))
    weight = F.pow(F.lit(0.5), age / F.lit(half_life))
    return parts.groupBy("user_id", "song_id").agg(F.sum(F.col("play_count") * weight).alias("weighted_plays"))


def decayed_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's play log, added day by day to a fresh store, as of its last
    complete week."""
    store = new_work_dir(spark, "decayed-counts")
    counts = materialize(daily_counts(read_play_log(spark, table_path(data_dir, "play_log"), "parquet"))
                         .repartition("day"), "daily-counts")
    for row in counts.select("day").distinct().orderBy("day").collect():  # one short text per day
        apply_day(counts, store, row["day"])
    return decayed_counts(spark, store)


DECAYED_PLAY_COUNTS_SQL = f"""
SELECT user_id, song_id,
       SUM(pow(0.5, date_diff('day', try_strptime(play_date, '%Y%m%d'), TIMESTAMP '2026-03-29') / 7.0)) AS weighted_plays
FROM play_log
WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND regexp_full_match(play_date, '[0-9]{{8}}')
      AND try_strptime(play_date, '%Y%m%d') IS NOT NULL AND play_date <= '{REFERENCE_DAY}'
GROUP BY user_id, song_id"""
