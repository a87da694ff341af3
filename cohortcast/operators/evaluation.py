"""Campaign evaluation: valid clicks, send and click counts, click-through rates.

Both readings are built from the same three small relations - cohort sizes,
routes (or reach) and the clicking user's cohort - so no notification x user
audience is ever expanded just to be counted:

* ``sent`` sums the sizes of the cohorts a notification reaches;
* a click matches the audience when the (notification, clicking user's
  cohort) pair is a route, because every user has exactly one cohort.

``compat`` reproduces the legacy job: click rows (not users) are counted,
an untargeted artist adds one phantom send, and a notification without
matched clicks has null ``clicked`` and ``ctr``.  ``documented`` counts
distinct users on both sides, so ``0 <= ctr <= 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortcast.functions.numeric import ratio
from cohortcast.operators.cohorts import cohort_sizes
from cohortcast.operators.targeting import complete_notification_artists
from cohortcast.session import materialize

TOP_N = 5
#: Rows that one task writes for one listener, song and artist at a time.
EXPANSION_CHUNK = 10_000


def valid_notification_ids(notification_artists: DataFrame) -> DataFrame:
    """Distinct ids with at least one row naming an artist."""
    return complete_notification_artists(notification_artists).select(
        "notification_id").distinct()


def valid_clicks(clicks: DataFrame, notification_artists: DataFrame) -> DataFrame:
    """``(notification_id, user_id)``: clicks with no null field on a valid
    notification (the job's rule: a missing date drops the click).  Repeats
    are kept."""
    complete = clicks.where(F.col("notification_id").isNotNull()
                            & F.col("user_id").isNotNull()
                            & F.col("click_date").isNotNull())
    return (complete.join(valid_notification_ids(notification_artists),
                          "notification_id", "left_semi")
            .select("notification_id", "user_id"))


def valid_clicks_documented(clicks: DataFrame, notification_artists: DataFrame) -> DataFrame:
    """``(notification_id, user_id, click_date)``: clicks naming a user on a
    valid notification; a missing date keeps the click.  Repeats are kept."""
    named = clicks.where(F.col("notification_id").isNotNull() & F.col("user_id").isNotNull())
    return (named.join(valid_notification_ids(notification_artists),
                       "notification_id", "left_semi")
            .select("notification_id", "user_id", "click_date"))


def _with_cohort(clicks: DataFrame, cohorts: DataFrame, how: str = "inner") -> DataFrame:
    return clicks.join(cohorts.select("user_id", "cohort_id"), "user_id", how)


# ---------------------------------------------------------------- compat --

def notification_send_counts(routes: DataFrame, cohorts: DataFrame) -> DataFrame:
    """``(notification_id, sent)``: audience rows per valid notification, as the
    job counts them - each routed cohort's members, plus one for a null route
    (or a cohort without members)."""
    sizes = cohort_sizes(cohorts)
    return (routes.join(sizes, "cohort_id", "left")
            .groupBy("notification_id")
            .agg(F.sum(F.coalesce("members", F.lit(1))).cast("long").alias("sent")))


def notification_click_counts(clicks: DataFrame, routes: DataFrame,
                              cohorts: DataFrame) -> DataFrame:
    """``(notification_id, clicked)``: click rows (repeats count) by users the
    notification was routed to; notifications without one have no row.
    ``clicks`` are ``valid_clicks`` rows."""
    routed = routes.where(F.col("cohort_id").isNotNull())
    return (_with_cohort(clicks, cohorts)
            .join(routed, ["notification_id", "cohort_id"], "left_semi")
            .groupBy("notification_id").agg(F.count(F.lit(1)).alias("clicked")))


def notification_ctr(sends: DataFrame, click_counts: DataFrame) -> DataFrame:
    """``(notification_id, sent, clicked, ctr)`` per valid notification; clicked
    and ctr are null without matched clicks, and ctr can exceed 1."""
    return (sends.join(click_counts, "notification_id", "left")
            .select("notification_id", "sent", "clicked",
                    ratio(F.col("clicked"), F.col("sent")).alias("ctr")))


# ------------------------------------------------------------ documented --

def notification_ctr_documented(reach: DataFrame, cohorts: DataFrame,
                                clicks: DataFrame) -> DataFrame:
    """``(notification_id, sent, clicked, ctr)`` per notification with an
    audience: distinct users reached, distinct of them who clicked (0 when
    none).  ``clicks`` are ``valid_clicks_documented`` rows."""
    per_cohort = cohort_ctr(reach, cohorts, clicks)
    return (per_cohort.groupBy("notification_id")
            .agg(F.sum("sent").alias("sent"), F.sum("clicked").alias("clicked"))
            .select("notification_id", "sent", "clicked",
                    ratio(F.col("clicked"), F.col("sent")).alias("ctr")))


def cohort_ctr(reach: DataFrame, cohorts: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(notification_id, cohort_id, sent, clicked, ctr)`` for each cohort a
    notification reaches: its members, and those of them who clicked."""
    sizes = cohort_sizes(cohorts).withColumnRenamed("members", "sent")
    clickers = (_with_cohort(clicks.select("notification_id", "user_id").distinct(), cohorts)
                .join(reach.select("notification_id", "cohort_id"),
                      ["notification_id", "cohort_id"], "left_semi")
                .groupBy("notification_id", "cohort_id")
                .agg(F.count(F.lit(1)).alias("clicked")))
    return (reach.select("notification_id", "cohort_id")
            .join(sizes, "cohort_id")
            .join(clickers, ["notification_id", "cohort_id"], "left")
            .select("notification_id", "cohort_id", "sent",
                    F.coalesce("clicked", F.lit(0)).cast("long").alias("clicked"))
            .withColumn("ctr", ratio(F.col("clicked"), F.col("sent"))))


def clicks_outside_audience(clicks: DataFrame, reach: DataFrame,
                            cohorts: DataFrame) -> DataFrame:
    """``(notification_id, outside_clicks, outside_users)``: click rows whose
    user the notification did not reach (users without a cohort included).
    ``clicks`` are ``valid_clicks_documented`` rows."""
    outside = (_with_cohort(clicks.select("notification_id", "user_id"), cohorts, "left")
               .join(reach.select("notification_id", "cohort_id"),
                     ["notification_id", "cohort_id"], "left_anti"))
    per_user = outside.groupBy("notification_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("notification_id").agg(
        F.sum("n").alias("outside_clicks"), F.count(F.lit(1)).alias("outside_users"))


def clicks_after_plays(clicks: DataFrame, plays: DataFrame) -> DataFrame:
    """Clicks dated after the last day of the play log (both ``yyyyMMdd``;
    malformed or impossible dates never qualify): the clicks a cohort model learned from
    that log has not seen.  The cut-off is one scalar computed once."""
    day = "^[0-9]{8}$"
    is_date = F.try_to_timestamp("play_date", F.lit("yyyyMMdd")).isNotNull()
    cutoff = (plays.where(F.col("play_date").rlike(day) & is_date)
              .agg(F.max("play_date").alias("cutoff")).scalar())
    return clicks.where(F.col("click_date").rlike(day) & (F.col("click_date") > cutoff))


# ------------------------------------------------------------- rankings --

def _rank_order():
    return [F.desc_nulls_last("ctr"), F.asc("notification_id")]


def top_notifications(ctr: DataFrame, n: int = TOP_N) -> DataFrame:
    """``(rank, notification_id, sent, clicked, ctr)``: the ``n`` highest ctrs,
    nulls last, ties by notification id.  A distributed top-k (each task keeps
    its best ``n``), then ranks on at most ``n`` rows."""
    top = ctr.orderBy(*_rank_order()).limit(n)
    rank = F.row_number().over(Window.orderBy(*_rank_order())).cast("int")
    return top.select(rank.alias("rank"), "notification_id", "sent", "clicked", "ctr")


def top_notifications_sql(spark, view: str, n: int = TOP_N) -> DataFrame:
    """``top_notifications`` over a registered view, in SQL."""
    return spark.sql(f"""
        SELECT CAST(row_number() OVER (ORDER BY ctr DESC NULLS LAST, notification_id) AS INT)
                   AS rank, notification_id, sent, clicked, ctr
        FROM (SELECT * FROM {view}
              ORDER BY ctr DESC NULLS LAST, notification_id LIMIT {int(n)})""")


def mean_top_ctr(top: DataFrame) -> DataFrame:
    """``(notifications, mean_ctr)``: unweighted mean of the non-null ctrs."""
    return top.agg(F.count("ctr").alias("notifications"), F.avg("ctr").alias("mean_ctr"))


def pooled_top_ctr(top: DataFrame) -> DataFrame:
    """``(sent, clicked, ctr)``: the top rows pooled, weighted by size."""
    return top.agg(F.sum("sent").alias("sent"), F.sum("clicked").alias("clicked")).select(
        "sent", "clicked", ratio(F.col("clicked"), F.col("sent")).alias("ctr"))


# ----------------------------------------------------------- recipients --

def recipients_compat(top: DataFrame, routes: DataFrame, cohorts: DataFrame,
                      heard: DataFrame) -> DataFrame:
    """``(notification_id, user_id, artist_id)`` as the job's recipient report:
    for each route of a top notification, one row per (play, pair) of every
    member of the routed cohort, naming the artist played.  Rows are not
    deduplicated; a null route, or a cohort without such rows, gives one row
    of nulls.

    Plays stay aggregated per (user, artist) in the ``listening`` table ``heard`` and are expanded
    back to one row per play only at the end: first into chunks of
    ``EXPANSION_CHUNK`` rows, which are dealt over all tasks, then inside each
    chunk, so one listener's many plays of an artist never meet in one place.
    """
    top_routes = routes.join(F.broadcast(top.select("notification_id")), "notification_id")
    routed = top_routes.where(F.col("cohort_id").isNotNull())
    members = cohorts.join(routed.select("cohort_id").distinct(), "cohort_id")
    played = materialize(heard.where(F.col("compat_plays") > 0).join(members, "user_id")
                         .select("cohort_id", "user_id", "artist_id", F.col("compat_plays").alias("n")), "played")
    rows = repeat_rows(played.join(routed, "cohort_id")
                       .select("notification_id", "user_id", "artist_id", "n"), "n")
    covered = played.select("cohort_id").distinct()
    empty = (top_routes.join(covered, "cohort_id", "left_anti")
             .select("notification_id",
                     F.lit(None).cast("string").alias("user_id"),
                     F.lit(None).cast("string").alias("artist_id")))
    return rows.unionByName(empty)


def repeat_rows(rows: DataFrame, times: str, chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """Every row as often as its column ``times`` says, without that column."""
    others = [c for c in rows.columns if c != times]
    starts = F.sequence(F.lit(0).cast("long"), F.col(times).cast("long") - 1, F.lit(chunk).cast("long"))
    # A set number of partitions: by their size now, adaptive execution would
    # join them into one.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (rows.where(F.col(times) > 0).withColumn("__start", F.explode(starts))
              .repartition(tasks, *others, "__start"))
    size = F.least(F.lit(chunk), F.col(times) - F.col("__start")).cast("int")
    return chunks.withColumn("__row", F.explode(F.array_repeat(F.lit(1), size))).select(*others)


def recipients_documented(top: DataFrame, reach: DataFrame, cohorts: DataFrame) -> DataFrame:
    """``(notification_id, user_id, artist_id)``: each user a top notification
    reaches, with the artist it promotes to them."""
    top_reach = reach.join(F.broadcast(top.select("notification_id")), "notification_id")
    return (cohorts.select("user_id", "cohort_id")
            .join(top_reach, "cohort_id")
            .select("notification_id", "user_id", "artist_id"))


def preview(rows: DataFrame, n: int = 20) -> DataFrame:
    """``rank`` plus the first ``n`` rows by notification, then user."""
    order = [F.asc("notification_id"), F.asc("user_id")]
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "notification_id", "user_id", "artist_id")


# DuckDB statements, stating what the functions above return.  They need the
# CTEs of the targeting module.
VALID_IDS_CTE = """valid_ids AS (SELECT DISTINCT notification_id FROM notify_rows)"""

VALID_CLICKS_CTE = """valid_clicks AS (
    SELECT notification_id, user_id FROM notify_clicks
    WHERE notification_id IS NOT NULL AND user_id IS NOT NULL AND click_date IS NOT NULL
      AND notification_id IN (SELECT notification_id FROM valid_ids))"""

VALID_CLICKS_DOC_CTE = """valid_clicks_doc AS (
    SELECT notification_id, user_id, click_date FROM notify_clicks
    WHERE notification_id IS NOT NULL AND user_id IS NOT NULL
      AND notification_id IN (SELECT notification_id FROM valid_ids))"""

COMPAT_CTR_CTE = """compat_audience AS (
    SELECT r.notification_id, r.cohort_id, c.user_id
    FROM routes r LEFT JOIN cohorts c ON r.cohort_id = c.cohort_id),
sends AS (
    SELECT notification_id, COUNT(*) AS sent FROM compat_audience GROUP BY notification_id),
click_counts AS (
    SELECT a.notification_id, COUNT(*) AS clicked
    FROM valid_clicks v JOIN compat_audience a
      ON v.notification_id = a.notification_id AND v.user_id = a.user_id
    GROUP BY a.notification_id),
compat_ctr AS (
    SELECT s.notification_id, s.sent, k.clicked,
           CAST(k.clicked AS DOUBLE) / s.sent AS ctr
    FROM sends s LEFT JOIN click_counts k ON s.notification_id = k.notification_id)"""

DOC_CTR_CTE = """doc_cohort_ctr AS (
    SELECT a.notification_id, a.cohort_id, COUNT(*) AS sent,
           COUNT(*) FILTER (WHERE k.user_id IS NOT NULL) AS clicked
    FROM audience a LEFT JOIN (SELECT DISTINCT notification_id, user_id FROM valid_clicks_doc) k
      ON a.notification_id = k.notification_id AND a.user_id = k.user_id
    GROUP BY a.notification_id, a.cohort_id),
doc_ctr AS (
    SELECT notification_id, CAST(SUM(sent) AS BIGINT) AS sent,
           CAST(SUM(clicked) AS BIGINT) AS clicked,
           CAST(SUM(clicked) AS DOUBLE) / SUM(sent) AS ctr
    FROM doc_cohort_ctr GROUP BY notification_id)"""


def top_cte(name: str, source: str, n: int = TOP_N) -> str:
    return f"""{name} AS (
    SELECT CAST(row_number() OVER (ORDER BY ctr DESC NULLS LAST, notification_id) AS INTEGER)
               AS rank, notification_id, sent, clicked, ctr
    FROM {source} ORDER BY ctr DESC NULLS LAST, notification_id LIMIT {n})"""
