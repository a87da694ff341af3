"""File-to-file jobs: the campaign run, its stages, and the stored play counts.

``run_campaign`` is the whole job: four raw inputs and an output folder in,
a cohort table and three reports out.  The cohort table is written once,
under ``<out>/cohorts``, and every report is computed from that written table.
A rerun (with ``save_mode="overwrite"``) reuses a cohort table whose write
completed, and replaces each report whole through Spark's output committer,
so a run stopped at any point can simply be started again.

``merge_play_counts`` keeps a stored play-count table up to date one daily
batch at a time; each merge is recorded, so re-applying a batch is a no-op.
"""

from __future__ import annotations

import json
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortcast.operators import factors as fx
from cohortcast.operators.evaluation import mean_top_ctr, valid_notification_ids
from cohortcast.operators import plays as pl
from cohortcast.plans import reports
from cohortcast.plans.campaign import Campaign
from cohortcast.plans.models import learn_cohorts, write_cohort_table
from cohortcast.session import materialize, new_work_dir, work_scope
from cohortcast.sources import fs
from cohortcast.sources import sinks
from cohortcast.sources.readers import (CampaignInputs, read_inputs, read_play_log,
                                        read_table_inputs, table_path)

log = logging.getLogger(__name__)

COHORTS_DIR = "cohorts"
TARGETS_DIR = "targets"
MEAN_CTR_DIR = "MeanCTR"
MODES = ("compat", "documented")


# ------------------------------------------------------------------ stages

def choose_cohort_artists_stage(inputs: CampaignInputs, cohorts: DataFrame, out_dir: str,
                                save_mode: str = "errorifexists",
                                listening: DataFrame | None = None
                                ) -> tuple[DataFrame, DataFrame]:
    """Second stage of the job: pick each cohort's artist (one cohort per
    artist), write the membership report and keep the targets table under
    ``<out>/targets`` for the evaluation stage.  Returns (membership, targets)
    as written."""
    spark = cohorts.sparkSession
    targets_path = f"{out_dir.rstrip('/')}/{TARGETS_DIR}"
    first = Campaign(inputs, cohorts, listening=listening)
    first.targets.write.mode(save_mode).parquet(targets_path)
    targets = spark.read.parquet(targets_path)
    c = Campaign(inputs, cohorts, targets=targets, listening=first.listening)
    sinks.write_membership_report(c.membership, out_dir, save_mode)
    return read_membership(spark, out_dir), targets


def evaluate_campaign_stage(inputs: CampaignInputs, cohorts: DataFrame, targets: DataFrame,
                            out_dir: str, save_mode: str = "errorifexists") -> DataFrame:
    """Third stage of the job: route notifications through the targets, score
    them and write the top-five CTR report.  Returns the ranked rows written."""
    c = Campaign(inputs, cohorts, targets=targets)
    sinks.write_ctr_report(c.top, out_dir, save_mode)
    return ranked_ctr_report(cohorts.sparkSession, out_dir)


def read_membership(spark: SparkSession, out_dir: str) -> DataFrame:
    """The membership report read back under the pipeline's column names."""
    return sinks.read_membership_report(spark, out_dir).select(
        F.col("ClusterId").alias("cohort_id"), F.col("ArtistId").alias("artist_id"),
        F.col("UserId").alias("user_id"))


# ---------------------------------------------------------------- the job

def describe_run(counts: DataFrame, implicit: bool, k: int, seed: int) -> dict:
    """What a cohort table depends on: the model's settings and the plays."""
    plays = counts.agg(F.sum("play_count"), F.count(F.lit(1)),
                       F.bit_xor(F.xxhash64("user_id", "song_id", "play_count"))).first()
    return {"implicit": implicit, "k": k, "seed": seed, "plays": list(plays)}


def cohort_table(counts: DataFrame, out_dir: str, implicit: bool, k: int = fx.KMEANS_K,
                 seed: int = fx.KMEANS_SEED, save_mode: str = "errorifexists") -> DataFrame:
    """The run's cohort table, learned from play counts and written once.

    A finished table of an earlier run is used again when that run had the same
    settings and plays.  Another one is replaced if ``save_mode`` is
    ``"overwrite"`` and an error otherwise, before anything is trained.
    """
    spark = counts.sparkSession
    path = f"{out_dir.rstrip('/')}/{COHORTS_DIR}"
    run = json.dumps(describe_run(counts, implicit, k, seed))
    if fs.committed(spark, path):
        stored = spark.read.parquet(path)
        if stored.schema["cohort_id"].metadata.get("run") == run:
            return stored
        if save_mode != "overwrite":
            raise FileExistsError(f"{path} holds the cohorts of a different run")
    learned = learn_cohorts(counts, implicit=implicit, k=k, seed=seed)
    # The description is committed with the table, so a stop never parts them.
    return write_cohort_table(learned.cohorts, path, run)


def require_free_outputs(spark: SparkSession, out_dir: str) -> None:
    """Stop when the output folder already holds anything."""
    if fs.list_names(spark, out_dir):
        raise FileExistsError(f"{out_dir} exists; ask for overwriting to replace its reports")


def preflight(inputs: CampaignInputs) -> DataFrame:
    """``(input_table, total_rows, usable_rows, ready)``: one row per input of the
    campaign job; an input without a usable row is not ready."""
    def present(*columns: str) -> Column:
        return reduce(Column.__and__, (F.col(c).isNotNull() for c in columns))

    names = inputs.notification_artists
    known = valid_notification_ids(names).withColumn("known", F.lit(True))
    # Total and usable rows are counted in one pass over each input.
    usable = {
        "play_log": (inputs.plays, present("user_id", "song_id")),
        "song_meta_lines": (inputs.song_lines,
                            F.exists(F.slice(F.split("line", ","), 2, 1 << 30), lambda x: x != "")),
        "notify_artists": (names, present("notification_id", "artist_id")),
        "notify_clicks": (inputs.clicks.join(known, "notification_id", "left"),
                          present("known", "user_id", "click_date")),
    }
    rows = [table.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(good).alias("usable_rows"))
            .select(F.lit(name).alias("input_table"), "*", (F.col("usable_rows") > 0).alias("ready"))
            for name, (table, good) in usable.items()]
    return reduce(DataFrame.unionByName, rows)


def campaign_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the folder's tables hold what a campaign run needs."""
    return preflight(read_table_inputs(spark, data_dir))


def run_campaign(inputs: CampaignInputs, out_dir: str, mode: str = "compat",
                 save_mode: str = "errorifexists", implicit: bool | None = None,
                 k: int = fx.KMEANS_K, seed: int = fx.KMEANS_SEED,
                 stages: tuple[str, ...] = ("cohorts", "membership", "ctr", "recipients"),
                 single_file: bool = True) -> DataFrame | None:
    """Run the campaign job and return the ranked CTR report as written
    (``None`` when the run stops before the CTR report).

    ``mode="compat"`` reproduces the legacy job (explicit ratings, one
    cohort per artist, click rows); ``mode="documented"`` follows the specification
    (implicit feedback, merged audiences, distinct clicking users) and also
    writes the mean top-five CTR under ``<out>/MeanCTR``.  ``implicit``
    overrides the feedback type of either mode.  ``save_mode`` applies to all
    reports; without ``"overwrite"`` an existing one stops the run before any
    training.  ``single_file=False`` lets every task write its own file.  ``stages`` may stop the run early, e.g. after the cohort table.

    Intermediate tables the run writes under the checkpoint folder are
    removed when it ends; the outputs under ``out_dir`` stay.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    spark = inputs.plays.sparkSession
    use_implicit = (mode == "documented") if implicit is None else implicit
    if save_mode != "overwrite":
        require_free_outputs(spark, out_dir)
    for row in preflight(inputs).where("NOT ready").collect():
        log.warning("%s has no usable row among %d", row["input_table"], row["total_rows"])
    with work_scope() as created:
        try:
            counts = pl.play_counts_by_user(inputs.plays)
            cohorts = cohort_table(counts, out_dir, use_implicit, k, seed, save_mode)
            if stages == ("cohorts",):
                return None
            c = Campaign(inputs, cohorts, play_counts=counts)
            if "membership" in stages:
                sinks.write_membership_report(c.report_membership(mode), out_dir, save_mode,
                                              single_file)
            top = None
            if "ctr" in stages:
                sinks.write_ctr_report(c.report_ctr(mode), out_dir, save_mode)
                top = ranked_ctr_report(spark, out_dir)
                if mode == "documented":
                    (mean_top_ctr(top).coalesce(1).write.mode(save_mode)
                     .option("header", "true").csv(f"{out_dir.rstrip('/')}/{MEAN_CTR_DIR}"))
            if "recipients" in stages:
                sinks.write_recipient_folders(c.report_recipients(mode), out_dir, save_mode,
                                              single_file)
            return top
        finally:
            for path in created:
                fs.delete_tree(spark, path)


def ranked_ctr_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written CTR report as ranked rows: rank is the row's position in
    the file (at most n rows, in one file)."""
    rows = sinks.read_ctr_report(spark, out_dir).coalesce(1).withColumn(
        "__pos", F.monotonically_increasing_id())
    rank = F.row_number().over(Window.orderBy("__pos")).cast("int")
    return rows.select(rank.alias("rank"), F.col("notifyId").alias("notification_id"),
                       F.col("UserSendCount").alias("sent"),
                       F.col("click_cnt").alias("clicked"), F.col("CTR").alias("ctr"))


def campaign_job(spark: SparkSession, plays: str, song_lines: str, notification_artists: str,
                 clicks: str, out_dir: str, mode: str = "compat", save_mode: str = "errorifexists",
                 fmt: str = "csv", **options) -> DataFrame | None:
    """Entry point with the four input locations and an output folder."""
    inputs = read_inputs(spark, plays, song_lines, notification_artists, clicks, fmt)
    return run_campaign(inputs, out_dir, mode=mode, save_mode=save_mode, **options)


# ------------------------------------------------------ reports over a folder

def write_membership_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership (rule cohorts) written as one headed CSV file and read back."""
    out = new_work_dir(spark, "membership")
    sinks.write_membership_report(reports.campaign(spark, data_dir).membership, out)
    return sinks.read_membership_report(spark, out)


def write_ctr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's top five written as one headed CSV file and read back."""
    out = new_work_dir(spark, "ctr")
    sinks.write_ctr_report(reports.campaign(spark, data_dir).top, out)
    return sinks.read_ctr_report(spark, out)


def write_recipient_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's recipient report written one folder per notification and read back."""
    out = new_work_dir(spark, "recipients")
    sinks.write_recipient_folders(reports.campaign(spark, data_dir).recipients, out)
    return sinks.read_recipient_folders(spark, out).select("notifyId", "UserId", "artistIds")


def choose_cohort_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second stage over rule cohorts: membership as written."""
    c = reports.campaign(spark, data_dir)
    membership, _ = choose_cohort_artists_stage(c.inputs, c.cohorts, new_work_dir(spark, "choose"),
                                                listening=c.listening)
    return membership


def evaluate_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third stage over rule cohorts and their targets: the top five written."""
    c = reports.campaign(spark, data_dir)
    return evaluate_campaign_stage(c.inputs, c.cohorts, c.targets,
                                   new_work_dir(spark, "evaluate"))


def campaign_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole legacy job over the folder's tables, into a fresh folder."""
    return run_campaign(read_table_inputs(spark, data_dir), new_work_dir(spark, "campaign"),
                        mode="compat")


def campaign_report_job_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job as the specification describes it, into a fresh folder."""
    return run_campaign(read_table_inputs(spark, data_dir), new_work_dir(spark, "campaign"),
                        mode="documented")


def rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run that stopped after writing its cohort table, started again with
    overwrite on the same folder: the cohort table is reused, the reports are
    written whole."""
    inputs = read_table_inputs(spark, data_dir)
    out = new_work_dir(spark, "campaign")
    run_campaign(inputs, out, mode="compat", stages=("cohorts",))
    return run_campaign(inputs, out, mode="compat", save_mode="overwrite")


# ------------------------------------------------------------ validation

def quarantine_plays(plays: DataFrame, rejected_dir: str, valid_dir: str | None = None,
                     save_mode: str = "errorifexists") -> DataFrame:
    """Write the play rows validation drops, with their reason, to their own
    table (and, when asked, the valid plays to another), and return the
    rejected rows as written."""
    pl.rejected_plays(plays).write.mode(save_mode).parquet(rejected_dir)
    if valid_dir is not None:
        pl.valid_plays(plays).write.mode(save_mode).parquet(valid_dir)
    return plays.sparkSession.read.parquet(rejected_dir)


def rejected_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's rejected play rows, quarantined in a table of their own."""
    plays = read_play_log(spark, table_path(data_dir, "play_log"), "parquet")
    return quarantine_plays(plays, new_work_dir(spark, "rejected_plays"))


# ----------------------------------------------------- stored play counts

LOG_DIR = "_log"
NULL_BATCH = "__null__"
COUNTS_SCHEMA = "user_id string, song_id string, play_count bigint"
#: Parts that a new store deals its users into.
STORE_BUCKETS = 64


def _committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Versions of the store that have a commit record, oldest first."""
    names = fs.list_names(spark, f"{table_dir}/{LOG_DIR}")
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def _last_commit(spark: SparkSession, table_dir: str) -> dict:
    """The store's latest commit record: its ``version``, the ``applied`` batches,
    the number of ``buckets`` and the version that wrote each bucket (``parts``)."""
    versions = _committed_versions(spark, table_dir)
    if not versions:
        return {"version": 0, "applied": [], "buckets": None, "parts": {}}
    return json.loads(fs.read_text(spark, f"{table_dir}/{LOG_DIR}/{versions[-1]}.json"))


def store_state(spark: SparkSession, table_dir: str) -> tuple[int, list[str]]:
    """The latest committed version of a stored table and its applied batches."""
    commit = _last_commit(spark, table_dir)
    return commit["version"], commit["applied"]


def _read_buckets(spark: SparkSession, table_dir: str, parts: dict[str, int]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(
        *(f"{table_dir}/v={version}/bucket={bucket}" for bucket, version in parts.items()))


def read_store(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored play counts at their latest committed version."""
    return _read_buckets(spark, table_dir, _last_commit(spark, table_dir)["parts"])


def merge_batches(spark: SparkSession, table_dir: str, batches: list[str],
                  counts: DataFrame, buckets: int = STORE_BUCKETS) -> bool:
    """Upsert ``(user_id, song_id, play_count)`` rows of new ``batches`` into
    the store: counts add to existing keys, new keys are inserted.  Returns
    False (and changes nothing) when one of the batches was already applied.

    Users are dealt into ``buckets``, a number that the first merge fixes.  A
    merge reads and rewrites only the buckets of users in the new batches.  They
    are written as a new version, then a commit record naming every applied
    batch and every bucket's version is written; readers only see committed
    versions, so a merge stopped half way leaves the table as it was.
    """
    last = _last_commit(spark, table_dir)
    if not batches or set(batches) & set(last["applied"]):
        return False
    buckets, version = last["buckets"] or buckets, last["version"] + 1
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int").alias("bucket")
    # At most one number per bucket.
    touched = [str(row["bucket"]) for row in counts.select(bucket).distinct().collect()]
    merged = (_read_buckets(spark, table_dir, {b: v for b, v in last["parts"].items() if b in touched})
              .unionByName(counts.select("user_id", "song_id", "play_count"))
              .groupBy("user_id", "song_id").agg(F.sum("play_count").alias("play_count")))
    # Rebalancing gives a bucket one file, or several if it is large.
    (merged.select("*", bucket).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{table_dir}/v={version}"))
    fs.write_text(spark, f"{table_dir}/{LOG_DIR}/{version}.json", json.dumps(
        {"version": version, "applied": last["applied"] + batches, "buckets": buckets,
         "parts": last["parts"] | {b: version for b in touched}}))
    return True


def staged_batches(plays: DataFrame, staging_dir: str) -> tuple[DataFrame, list[str]]:
    """Count valid plays per play day, stored by day, and name the days.

    A day's name is text that begins with ``day``, so that an empty one differs
    from a null one and none is taken for a number."""
    spark = plays.sparkSession
    day = F.coalesce(F.concat(F.lit("day "), F.col("play_date")), F.lit(NULL_BATCH)).alias("batch")
    (pl.valid_plays(plays).groupBy(day, "user_id", "song_id")
     .agg(F.count(F.lit(1)).alias("play_count"))
     .write.mode("overwrite").partitionBy("batch").parquet(staging_dir))
    staged = spark.read.schema("user_id string, song_id string, play_count bigint, batch string"
                               ).parquet(staging_dir)
    return staged, sorted(r["batch"] for r in staged.select("batch").distinct().collect())


def merge_play_counts(plays: DataFrame, table_dir: str) -> DataFrame:
    """Merge the days of ``plays`` that the store at ``table_dir`` does not have
    yet, all in one pass, and return the stored table."""
    spark = plays.sparkSession
    staged, days = staged_batches(plays, f"{table_dir}/_staging")
    applied = set(store_state(spark, table_dir)[1])
    new = [day for day in days if day not in applied]
    merge_batches(spark, table_dir, new, staged.where(F.col("batch").isin(new)))
    return read_store(spark, table_dir)


def play_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play log merged day by day into a fresh stored play-count table."""
    plays = read_play_log(spark, table_path(data_dir, "play_log"), "parquet")
    return merge_play_counts(plays, new_work_dir(spark, "play_counts_store"))


# DuckDB statements over the raw tables, stating what the written reports hold.
WRITE_MEMBERSHIP_REPORT_SQL = reports.MEMBERSHIP_REPORT_SQL.replace(
    "SELECT DISTINCT t.cohort_id, t.artist_id, c.user_id",
    "SELECT DISTINCT t.cohort_id AS ClusterId, t.artist_id AS ArtistId, c.user_id AS UserId")
WRITE_CTR_REPORT_SQL = reports._with(reports._CTR, """
SELECT notification_id AS notifyId, sent AS UserSendCount, clicked AS click_cnt, ctr AS CTR
FROM compat_top ORDER BY rank""")
WRITE_RECIPIENT_FOLDERS_SQL = f"""SELECT notification_id AS notifyId, user_id AS UserId,
       artist_id AS artistIds FROM ({reports.RECIPIENTS_REPORT_SQL})"""
CAMPAIGN_PREFLIGHT_SQL = reports._with(reports._TARGETING, """
SELECT *, usable_rows > 0 AS ready FROM (
    SELECT 'play_log' AS input_table, COUNT(*) AS total_rows,
           (SELECT COUNT(*) FROM valid_plays) AS usable_rows FROM play_log
    UNION ALL
    SELECT 'song_meta_lines', COUNT(*),
           COUNT(*) FILTER (WHERE regexp_matches(line, '^[^,]*,.*[^,]')) FROM song_meta_lines
    UNION ALL
    SELECT 'notify_artists', COUNT(*), (SELECT COUNT(*) FROM notify_rows) FROM notify_artists
    UNION ALL
    SELECT 'notify_clicks', COUNT(*), (SELECT COUNT(*) FROM valid_clicks) FROM notify_clicks)""")
