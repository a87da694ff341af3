"""Running counts over arriving plays and clicks, with Structured Streaming.

Every query keeps its state in the state store under a checkpoint folder and
writes each micro-batch's output to ``<sink>/batch=<id>`` with overwrite.  A
micro-batch replayed after a failure rewrites the same folder, so the sink is
exactly-once without a transactional table format; a restart from the
checkpoint resumes after the last committed batch and counts nothing twice.

Late or out-of-order rows count like any others: no watermark is set, since
the counts are totals over the whole stream rather than per time window.

* aggregations run in update mode, so a batch holds the new totals of the keys
  it touched; ``latest_totals`` reads back the newest total of every key;
* deduplication runs in append mode, so a batch holds only first sightings.

Every ``COMPACT_EVERY`` micro-batches the sink is compacted: what it holds up to
then is written to ``<sink>/compacted=<id>``.  Readers take the newest compaction
that is completely written and the micro-batches after it, so a stop at any point
of a compaction changes nothing.  Older folders stay until they are cleaned up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.operators import evaluation as ev
from cohortcast.operators import plays as pl
from cohortcast.plans.campaign import Campaign
from cohortcast.session import materialize, new_work_dir
from cohortcast.sources import fs
from cohortcast.sources.readers import (CLICK_SCHEMA, PLAY_SCHEMA, read_inputs,
                                        read_notification_artists, table_path)

BATCH, COMPACTED = "batch", "compacted"
COMPACT_EVERY = 100
PLAY_COUNTS = "user_id string, song_id string, play_count bigint"
CLICK_COUNTS = "notification_id string, user_id string, clicks bigint"
CLICKERS = "notification_id string, user_id string"


def read_stream(spark: SparkSession, location: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving under a folder or glob, read as a stream with a fixed
    schema (headerless CSV or Parquet)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("header", "false").csv(location)
    return reader.parquet(location)


def only(path: str) -> str:
    """A glob that matches ``path`` and nothing else: a stream reads a single
    file only through a glob."""
    return f"{path[:-1]}[{path[-1]}]"


def _numbers(spark: SparkSession, sink_dir: str, kind: str) -> list[int]:
    """Numbers of the sink's ``<kind>=<number>`` folders, in order."""
    names = fs.list_names(spark, sink_dir)
    return sorted(int(name.removeprefix(f"{kind}=")) for name in names if name.startswith(f"{kind}="))


def _parts(spark: SparkSession, sink_dir: str) -> tuple[int, list[int]]:
    """The newest completely written compaction (-1 if none) and the micro-batches after it."""
    compacted = next((n for n in reversed(_numbers(spark, sink_dir, COMPACTED))
                      if fs.committed(spark, f"{sink_dir}/{COMPACTED}={n}")), -1)
    return compacted, [n for n in _numbers(spark, sink_dir, BATCH) if n > compacted]


def written_rows(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """The sink's rows with ``batch``: those of the newest compaction, under its
    number, and those of every micro-batch after it."""
    compacted, later = _parts(spark, sink_dir)
    rows = spark.createDataFrame([], f"{schema}, {BATCH} int")
    if compacted >= 0:
        rows = (spark.read.schema(schema).parquet(f"{sink_dir}/{COMPACTED}={compacted}")
                .withColumn(BATCH, F.lit(compacted)))
    if later:
        rows = rows.unionByName(spark.read.schema(f"{schema}, {BATCH} int").option("basePath", sink_dir)
                                .parquet(*(f"{sink_dir}/{BATCH}={n}" for n in later)))
    return rows


def compact(spark: SparkSession, sink_dir: str, read: Callable[[SparkSession, str], DataFrame]) -> None:
    """Write what ``read`` returns of the sink as one table that stands for all
    micro-batches so far.  Without a new micro-batch nothing is written.  A running
    stream compacts its own sink; call this only while it is stopped."""
    _, later = _parts(spark, sink_dir)
    if later:
        read(spark, sink_dir).write.mode("overwrite").parquet(f"{sink_dir}/{COMPACTED}={later[-1]}")


def start_to_sink(stream: DataFrame, sink_dir: str, checkpoint_dir: str, output_mode: str,
                  processing_time: str | None = None,
                  read: Callable[[SparkSession, str], DataFrame] | None = None,
                  compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the query, writing micro-batch ``i`` to ``<sink>/batch=i``
    (replaced if replayed).  With ``processing_time`` (e.g. ``"1 minute"``) it
    keeps running; without, it drains what is available and stops.  ``read``
    returns the sink's rows; with it the sink is compacted regularly."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/{BATCH}={batch_id}")
        if read and (batch_id + 1) % compact_every == 0:
            compact(stream.sparkSession, sink_dir, read)

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def run_to_sink(stream: DataFrame, sink_dir: str, checkpoint_dir: str, output_mode: str,
                read: Callable[[SparkSession, str], DataFrame] | None = None,
                compact_every: int = COMPACT_EVERY) -> None:
    """Process everything available, then stop."""
    start_to_sink(stream, sink_dir, checkpoint_dir, output_mode, read=read,
                  compact_every=compact_every).awaitTermination()


def latest_totals(spark: SparkSession, sink_dir: str, keys: list[str], value: str,
                  schema: str) -> DataFrame:
    """The newest ``value`` of every key across all written micro-batches."""
    return written_rows(spark, sink_dir, schema).groupBy(*keys).agg(F.max_by(value, BATCH).alias(value))


def appended_rows(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """Every row appended by the written micro-batches."""
    return written_rows(spark, sink_dir, schema).drop(BATCH)


# ------------------------------------------------------------- play counts

def stream_play_counts(plays: DataFrame, sink_dir: str, checkpoint_dir: str,
                       compact_every: int = COMPACT_EVERY) -> None:
    """Maintain ``(user_id, song_id, play_count)`` totals over a play stream."""
    counts = pl.valid_plays(plays).groupBy("user_id", "song_id").agg(
        F.count(F.lit(1)).alias("play_count"))
    run_to_sink(counts, sink_dir, checkpoint_dir, "update", read_play_counts, compact_every)


def read_play_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current ``(user_id, song_id, play_count)`` totals of the sink."""
    return latest_totals(spark, sink_dir, ["user_id", "song_id"], "play_count", PLAY_COUNTS)


def play_counts_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts kept by a streaming query over the play log's files."""
    work = new_work_dir(spark, "play_counts_stream")
    plays = read_stream(spark, only(table_path(data_dir, "play_log")), PLAY_SCHEMA)
    stream_play_counts(plays, f"{work}/sink", f"{work}/checkpoint")
    return read_play_counts(spark, f"{work}/sink")


# ------------------------------------------------------------ click counts

def stream_click_counts(clicks: DataFrame, notification_artists: DataFrame,
                        sink_dir: str, checkpoint_dir: str) -> None:
    """Maintain click totals per (notification, user) over a click stream.

    Clicks count when they name a user and a valid notification (the valid
    ids are a static table joined to each micro-batch).  State is keyed by
    (notification, user), so a popular notification spreads over many keys.
    """
    valid = ev.valid_clicks_documented(clicks, notification_artists)
    per_user = valid.groupBy("notification_id", "user_id").agg(
        F.count(F.lit(1)).alias("clicks"))
    run_to_sink(per_user, sink_dir, checkpoint_dir, "update", read_user_clicks)


def read_user_clicks(spark: SparkSession, sink_dir: str) -> DataFrame:
    """``(notification_id, user_id, clicks)``: the current totals of the sink."""
    return latest_totals(spark, sink_dir, ["notification_id", "user_id"], "clicks", CLICK_COUNTS)


def read_click_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """``(notification_id, clicks, clickers)`` from the written totals."""
    return read_user_clicks(spark, sink_dir).groupBy("notification_id").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("clickers"))


def click_counts_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click totals kept by a streaming query over the click files."""
    work = new_work_dir(spark, "click_counts_stream")
    clicks = read_stream(spark, only(table_path(data_dir, "notify_clicks")), CLICK_SCHEMA)
    artists = read_notification_artists(spark, table_path(data_dir, "notify_artists"), "parquet")
    stream_click_counts(clicks, artists, f"{work}/sink", f"{work}/checkpoint")
    return read_click_counts(spark, f"{work}/sink")


# --------------------------------------------------------------- live CTR

def stream_clickers(clicks: DataFrame, campaign: Campaign, sink_dir: str,
                    checkpoint_dir: str) -> None:
    """Record each audience user's first click on a notification.

    The audience is static (cohorts and the cohorts each notification
    reaches); each micro-batch of valid clicks is matched through the
    clicking user's cohort, then deduplicated against all earlier clicks.
    """
    # The static sides are stored as tables: each micro-batch joins the same
    # stored rows instead of re-deriving cohorts from the play log.
    cohorts = materialize(campaign.cohorts)
    reach = materialize(campaign.reach.select("notification_id", "cohort_id"))
    valid = ev.valid_clicks_documented(clicks, campaign.inputs.notification_artists)
    matched = (valid.select("notification_id", "user_id")
               .join(cohorts, "user_id")
               .join(reach, ["notification_id", "cohort_id"], "left_semi")
               .select("notification_id", "user_id")
               .dropDuplicates(["notification_id", "user_id"]))
    run_to_sink(matched, sink_dir, checkpoint_dir, "append", read_clickers)


def read_clickers(spark: SparkSession, sink_dir: str) -> DataFrame:
    """``(notification_id, user_id)``: the recorded clickers."""
    return appended_rows(spark, sink_dir, CLICKERS)


def read_live_ctr(spark: SparkSession, campaign: Campaign, sink_dir: str) -> DataFrame:
    """``(notification_id, sent, clicked, ctr)`` from the recorded clickers."""
    clicked = read_clickers(spark, sink_dir).groupBy("notification_id").agg(F.count(F.lit(1)).alias("clicked"))
    sizes = campaign.cohorts.groupBy("cohort_id").agg(F.count(F.lit(1)).alias("members"))
    sent = (campaign.reach.join(sizes, "cohort_id").groupBy("notification_id")
            .agg(F.sum("members").alias("sent")))
    return (sent.join(clicked, "notification_id", "left")
            .select("notification_id", "sent",
                    F.coalesce("clicked", F.lit(0)).cast("long").alias("clicked"))
            .withColumn("ctr", F.try_divide(F.col("clicked").cast("double"),
                                            F.col("sent").cast("double"))))


def notification_ctr_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented click-through rates updated by a streaming query over the
    click files, against the static rule-cohort audience."""
    work = new_work_dir(spark, "ctr_stream")
    inputs = read_inputs(spark, table_path(data_dir, "play_log"),
                         table_path(data_dir, "song_meta_lines"),
                         table_path(data_dir, "notify_artists"),
                         table_path(data_dir, "notify_clicks"), fmt="parquet")
    campaign = Campaign(inputs)
    clicks = read_stream(spark, only(table_path(data_dir, "notify_clicks")), CLICK_SCHEMA)
    stream_clickers(clicks, campaign, f"{work}/sink", f"{work}/checkpoint")
    return read_live_ctr(spark, campaign, f"{work}/sink")


# DuckDB statement over the raw tables, stating the final click totals.
CLICK_COUNTS_SQL = """
WITH valid_ids AS (
    SELECT DISTINCT notification_id FROM notify_artists
    WHERE notification_id IS NOT NULL AND artist_id IS NOT NULL)
SELECT notification_id, COUNT(*) AS clicks, COUNT(DISTINCT user_id) AS clickers
FROM notify_clicks
WHERE notification_id IS NOT NULL AND user_id IS NOT NULL
  AND notification_id IN (SELECT notification_id FROM valid_ids)
GROUP BY notification_id"""
