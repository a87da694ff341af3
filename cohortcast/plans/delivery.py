"""Reports on the pushes that were actually sent, and the delivery report job.

They read the push log ``notify_sends`` beside the campaign's tables.  With each
report stands a DuckDB statement that says what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators import delivery as dl
from cohortcast.operators import push_effects as fx
from cohortcast.operators.evaluation import valid_clicks_documented
from cohortcast.operators.songs import song_artist_pairs
from cohortcast.plans import reports
from cohortcast.session import new_work_dir
from cohortcast.sources import fs
from cohortcast.sources.readers import (Location, read_clicks, read_notification_artists,
                                        read_play_log, read_sends, read_song_lines,
                                        read_table_inputs, table_path)
from cohortcast.sources.sinks import (read_conversion_report, read_delivery_report,
                                      write_delivery_report)


def delivery_job(spark: SparkSession, sends: Location, notification_artists: Location,
                 clicks: Location, out_dir: str, save_mode: str = "errorifexists",
                 fmt: str = "csv") -> DataFrame:
    """Score every notification over its logged pushes, write the report to
    ``out_dir`` and return it as written.

    An existing folder stops the job before it reads anything, unless
    ``save_mode`` is ``"overwrite"``."""
    if save_mode != "overwrite" and fs.exists(spark, out_dir):
        raise FileExistsError(f"{out_dir} exists; ask for overwriting to replace it")
    artists = read_notification_artists(spark, notification_artists, fmt)
    received = dl.receivers(dl.valid_sends(read_sends(spark, sends, fmt), artists),
                            valid_clicks_documented(read_clicks(spark, clicks, fmt), artists))
    write_delivery_report(dl.delivery_ctr(received), out_dir, save_mode)
    return read_delivery_report(spark, out_dir)


def delivery_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery report of the folder's logs, written to a fresh folder."""
    return delivery_job(spark, *[table_path(data_dir, name) for name in
                                 ("notify_sends", "notify_artists", "notify_clicks")],
                        new_work_dir(spark, "delivery"), fmt="parquet")


def _sends(spark: SparkSession, data_dir: str, artists: DataFrame) -> DataFrame:
    return dl.valid_sends(read_sends(spark, table_path(data_dir, "notify_sends"), "parquet"),
                          artists)


def targeting_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rates of pushes inside and outside each notification's target
    cohorts: whether targeting pays."""
    c = reports.campaign(spark, data_dir)
    sends = _sends(spark, data_dir, c.inputs.notification_artists)
    return dl.targeting_uplift(dl.receivers(sends, c.valid_clicks_documented), c.reach, c.cohorts)


def push_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate by the number of pushes that the user got in the week before."""
    c = reports.campaign(spark, data_dir)
    return dl.push_fatigue(_sends(spark, data_dir, c.inputs.notification_artists),
                           c.valid_clicks_documented)


def artist_cohort_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each promoted artist's listeners in the cohorts targeted with it."""
    c = reports.campaign(spark, data_dir)
    return dl.artist_cohort_reach(c.listening.where("plays > 0"),
                                  c.inputs.notification_artists, c.tops, c.cohorts)


def conversion_job(spark: SparkSession, sends: Location, notification_artists: Location,
                   plays: Location, song_lines: Location, out_dir: str,
                   save_mode: str = "errorifexists", fmt: str = "csv") -> DataFrame:
    """Compare listening to the promoted artists in the day after each push with
    the day before, write the report to ``out_dir`` and return it as written.

    An existing folder stops the job before it reads anything, unless
    ``save_mode`` is ``"overwrite"``."""
    if save_mode != "overwrite" and fs.exists(spark, out_dir):
        raise FileExistsError(f"{out_dir} exists; ask for overwriting to replace it")
    pairs = song_artist_pairs(read_song_lines(spark, song_lines, "text" if fmt == "csv" else fmt))
    rates = fx.push_conversion(read_sends(spark, sends, fmt),
                               read_notification_artists(spark, notification_artists, fmt),
                               read_play_log(spark, plays, fmt), pairs)
    write_delivery_report(rates, out_dir, save_mode)
    return read_conversion_report(spark, out_dir)


def push_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion report of the folder's logs, written to a fresh folder."""
    return conversion_job(spark, *[table_path(data_dir, name) for name in
                                   ("notify_sends", "notify_artists", "play_log", "song_meta_lines")],
                          new_work_dir(spark, "conversion"), fmt="parquet")


#: First and last day of the pushes, and of the plays that show who stayed.
CHURN_DAYS, STAYED_DAYS = ("20260302", "20260315"), ("20260316", "20260329")


def push_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who still listens after two weeks, by pushes for artists they do and don't play."""
    inputs = read_table_inputs(spark, data_dir)
    sends = read_sends(spark, table_path(data_dir, "notify_sends"), "parquet")
    return fx.push_churn(inputs.plays, song_artist_pairs(inputs.song_lines), inputs.notification_artists,
                         sends, CHURN_DAYS, STAYED_DAYS)


# DuckDB statements over the raw tables, stating what each report returns.
_RECEIVED = f"""{reports._TARGETING},
clickers AS (SELECT DISTINCT notification_id, user_id FROM valid_clicks_doc),
valid_sends AS (SELECT * FROM notify_sends WHERE user_id IS NOT NULL
                AND notification_id IN (SELECT notification_id FROM valid_ids)),
received AS (
    SELECT s.notification_id, s.user_id, k.user_id IS NOT NULL AS clicked
    FROM (SELECT DISTINCT notification_id, user_id FROM valid_sends) s
    LEFT JOIN clickers k USING (notification_id, user_id))"""

DELIVERY_REPORT_SQL = f"""WITH {_RECEIVED}
SELECT notification_id, COUNT(*) AS sent, COUNT(*) FILTER (WHERE clicked) AS clicked,
       CAST(COUNT(*) FILTER (WHERE clicked) AS DOUBLE) / COUNT(*) AS ctr
FROM received GROUP BY notification_id"""

TARGETING_UPLIFT_SQL = f"""WITH {_RECEIVED},
placed AS (
    SELECT r.*, EXISTS (SELECT 1 FROM audience a WHERE a.notification_id = r.notification_id
                        AND a.user_id = r.user_id) AS inside FROM received r),
sums AS (
    SELECT notification_id, COUNT(*) FILTER (WHERE inside) AS i_sent,
           COUNT(*) FILTER (WHERE inside AND clicked) AS i_clicked,
           COUNT(*) FILTER (WHERE NOT inside) AS o_sent,
           COUNT(*) FILTER (WHERE NOT inside AND clicked) AS o_clicked
    FROM placed GROUP BY notification_id)
SELECT notification_id, i_sent AS inside_sent, i_clicked AS inside_clicked,
       CAST(i_clicked AS DOUBLE) / NULLIF(i_sent, 0) AS inside_ctr,
       o_sent AS outside_sent, o_clicked AS outside_clicked,
       CAST(o_clicked AS DOUBLE) / NULLIF(o_sent, 0) AS outside_ctr
FROM sums"""

PUSH_FATIGUE_SQL = f"""WITH {_RECEIVED},
pushes AS (
    SELECT DISTINCT notification_id, user_id, CAST(sent_at AS BIGINT) AS sent_second
    FROM valid_sends WHERE regexp_full_match(sent_at, '[0-9]{{1,18}}')),
counted AS (
    SELECT notification_id, user_id, COUNT(*) OVER (
               PARTITION BY user_id ORDER BY sent_second
               RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING) AS recent_pushes
    FROM pushes)
SELECT recent_pushes, COUNT(*) AS pushes, COUNT(k.user_id) AS clicked,
       CAST(COUNT(k.user_id) AS DOUBLE) / COUNT(*) AS ctr
FROM counted p LEFT JOIN clickers k USING (notification_id, user_id)
GROUP BY recent_pushes"""

ARTIST_COHORT_REACH_SQL = f"""WITH {reports._TARGETING},
listeners AS (SELECT DISTINCT v.user_id, p.artist_id
              FROM valid_plays v JOIN doc_pairs p USING (song_id))
SELECT n.artist_id, COUNT(l.user_id) AS listeners, COUNT(t.cohort_id) AS covered,
       CAST(COUNT(t.cohort_id) AS DOUBLE) / NULLIF(COUNT(l.user_id), 0) AS reach
FROM (SELECT DISTINCT artist_id FROM notify_rows) n
LEFT JOIN listeners l ON l.artist_id = n.artist_id
LEFT JOIN cohorts c ON c.user_id = l.user_id
LEFT JOIN tops t ON t.cohort_id = c.cohort_id AND t.artist_id = n.artist_id
GROUP BY n.artist_id"""

PUSH_CONVERSION_SQL = f"""WITH {_RECEIVED},
pushes AS (
    SELECT DISTINCT notification_id, user_id, CAST(sent_at AS BIGINT) AS at
    FROM valid_sends WHERE regexp_full_match(sent_at, '[0-9]{{1,18}}')),
heard AS (
    SELECT DISTINCT l.user_id, n.notification_id, CAST(l.played_at AS BIGINT) AS played
    FROM play_log l JOIN doc_pairs p USING (song_id) JOIN notify_rows n USING (artist_id)
    WHERE regexp_full_match(l.played_at, '[0-9]{{1,18}}')),
found AS (
    SELECT p.notification_id, p.user_id, p.at,
           COALESCE(bool_or(h.played BETWEEN p.at AND p.at + 86399), false) AS after,
           COALESCE(bool_or(h.played BETWEEN p.at - 86400 AND p.at - 1), false) AS before
    FROM pushes p LEFT JOIN heard h USING (notification_id, user_id) GROUP BY ALL)
SELECT notification_id, COUNT(*) AS pushes, COUNT(*) FILTER (WHERE after) AS played_after,
       COUNT(*) FILTER (WHERE before) AS played_before,
       CAST(COUNT(*) FILTER (WHERE after) AS DOUBLE) / COUNT(*) AS after_rate,
       CAST(COUNT(*) FILTER (WHERE before) AS DOUBLE) / COUNT(*) AS before_rate
FROM found GROUP BY notification_id"""

PUSH_CHURN_SQL = f"""WITH {_RECEIVED},
dated AS (SELECT user_id, song_id, play_date FROM valid_plays WHERE regexp_full_match(play_date, '[0-9]{{8}}')),
early AS (SELECT DISTINCT user_id, song_id FROM dated WHERE play_date BETWEEN '20260302' AND '20260315'),
pushes AS (
    SELECT DISTINCT notification_id, user_id FROM valid_sends
    WHERE regexp_full_match(sent_at, '[0-9]{{1,18}}')
      AND TRY_CAST(sent_at AS BIGINT) BETWEEN 1772409600 AND 1773619199),
known AS (SELECT DISTINCT e.user_id, n.notification_id
          FROM early e JOIN doc_pairs p USING (song_id) JOIN notify_rows n USING (artist_id)),
per_user AS (
    SELECT u.user_id, COUNT(k.user_id) AS relevant_pushes,
           COUNT(p.notification_id) - COUNT(k.user_id) AS irrelevant_pushes,
           u.user_id IN (SELECT user_id FROM dated WHERE play_date BETWEEN '20260316' AND '20260329') AS stayed
    FROM (SELECT DISTINCT user_id FROM early) u LEFT JOIN pushes p ON p.user_id = u.user_id
    LEFT JOIN known k ON k.user_id = p.user_id AND k.notification_id = p.notification_id
    GROUP BY u.user_id)
SELECT relevant_pushes, irrelevant_pushes, COUNT(*) AS listeners, COUNT(*) FILTER (WHERE stayed) AS stayed,
       CAST(COUNT(*) FILTER (WHERE stayed) AS DOUBLE) / COUNT(*) AS retention
FROM per_user GROUP BY relevant_pushes, irrelevant_pushes"""
