"""Named reports over a folder of input tables.

Each function takes a session and a folder holding the Parquet tables
``play_log``, ``song_meta_lines``, ``notify_artists`` and ``notify_clicks`` and
returns the report as a ``DataFrame``.  Reports that depend on cohorts use
``rule_cohorts`` so their output is exact; the learned-cohort reports live in
``cohortcast.plans.models`` and the file-writing jobs in
``cohortcast.plans.jobs``.

Beside each report that can be stated in SQL is a DuckDB statement over the
same tables (registered as views under their names) that says what the
report returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import certainty
from cohortcast.operators import cohorts as coh
from cohortcast.operators import evaluation as ev
from cohortcast.operators import indexing as ix
from cohortcast.operators import plays as pl
from cohortcast.operators import profiles as pf
from cohortcast.operators import songs as sg
from cohortcast.operators import targeting as tg
from cohortcast.plans.campaign import Campaign
from cohortcast.session import materialize
from cohortcast.sources.readers import (read_clicks, read_notification_artists,
                                        read_play_log, read_table_inputs, table_path)


def campaign(spark: SparkSession, data_dir: str) -> Campaign:
    """One campaign over the folder's tables, with rule cohorts."""
    return Campaign(read_table_inputs(spark, data_dir))


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw play log of the folder."""
    return read_play_log(spark, table_path(data_dir, "play_log"), "parquet")


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts as a lazy plan, for reports that read them once; a
    ``Campaign`` stores them because its relations read them many times."""
    return pl.play_counts(_plays(spark, data_dir))


def _valid_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.valid_plays(_plays(spark, data_dir)).select("user_id", "song_id")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song-artist pairs (documented reading) of the folder's metadata."""
    return sg.song_artist_pairs(read_table_inputs(spark, data_dir).song_lines)


# ------------------------------------------------------------------ reading

def read_play_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable plays: every row naming a user and a song, values unchanged."""
    return pl.valid_plays(_plays(spark, data_dir))


def rejected_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play rows that validation drops, with the reason (computed, not
    written; ``jobs.rejected_plays`` quarantines them in a table)."""
    return pl.rejected_plays(_plays(spark, data_dir))


def read_notification_artists_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification-to-artist rows with both fields present."""
    rows = read_notification_artists(spark, table_path(data_dir, "notify_artists"), "parquet")
    return tg.complete_notification_artists(rows)


def read_notification_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click row as logged."""
    return read_clicks(spark, table_path(data_dir, "notify_clicks"), "parquet")


def valid_notification_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification ids with at least one row naming an artist; clicks on
    any other id are ignored."""
    return ev.valid_notification_ids(campaign(spark, data_dir).inputs.notification_artists)


def valid_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks on valid notifications with no null field, as the job keeps
    them (a missing date drops the click)."""
    return campaign(spark, data_dir).valid_clicks


def valid_clicks_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks naming a user on a valid notification; a missing date keeps
    the click."""
    return campaign(spark, data_dir).valid_clicks_documented


# ---------------------------------------------------------------- metadata

def parse_song_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata lines as (song, artist list) records, the job's split rules."""
    return sg.parse_song_lines(campaign(spark, data_dir).inputs.song_lines)


def song_artist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per song and credited non-empty artist field."""
    return _pairs(spark, data_dir)


def song_metadata_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of malformed or suspicious metadata lines by kind, for data
    quality review."""
    return sg.song_metadata_issues(campaign(spark, data_dir).inputs.song_lines)


# ------------------------------------------------------------------- plays

def play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per (user, song): the rating the taste model learns from."""
    return _counts(spark, data_dir)


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users numbered densely, most distinct songs first: the factorisation's
    user ids."""
    return ix.user_index(_counts(spark, data_dir))


def song_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs numbered densely, most listeners first: the factorisation's song
    ids."""
    return ix.song_index(_counts(spark, data_dir))


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse user x song rating matrix in index form."""
    counts = campaign(spark, data_dir).play_counts
    return ix.rating_triples(counts, ix.user_index(counts), ix.song_index(counts))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: plays, distinct songs and distinct catalogued artists."""
    return pf.user_listening_profile(materialize(_counts(spark, data_dir)), _pairs(spark, data_dir))


def artist_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: plays credited (duets credit every artist) and distinct
    listeners."""
    return pf.artist_play_counts(_counts(spark, data_dir), _pairs(spark, data_dir))


def song_listener_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song: plays and distinct listeners."""
    return pl.song_listener_counts(_counts(spark, data_dir))


def uncatalogued_song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played songs no metadata line lists, with their volume: gaps in the
    catalogue that cohort affinity cannot see."""
    lines = read_table_inputs(spark, data_dir).song_lines
    return pf.uncatalogued_song_plays(_counts(spark, data_dir), lines)


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of each artist's listeners, cheap enough to size
    audiences before a campaign."""
    return pf.approx_artist_listeners(_valid_plays(spark, data_dir), _pairs(spark, data_dir))


def approx_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of each song's listeners."""
    return pl.approx_song_listeners(_valid_plays(spark, data_dir))


# ----------------------------------------------------------------- cohorts

def rule_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A deterministic stand-in cohort per listener, from their favourite
    artist, so cohort-based reports can be checked exactly."""
    return campaign(spark, data_dir).cohorts


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per cohort, and how many of them have a catalogued play."""
    c = campaign(spark, data_dir)
    return coh.cohort_sizes(c.cohorts, c.listening)


def cohort_artist_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per cohort and artist, also registered as the SQL view
    ``cohort_artist_affinity``."""
    affinity = campaign(spark, data_dir).affinity
    affinity.createOrReplaceTempView("cohort_artist_affinity")
    return spark.table("cohort_artist_affinity")


def cohort_top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's most played artist."""
    return campaign(spark, data_dir).tops


def cohort_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cohort per top artist, as the job assigns them (other cohorts
    sharing the artist get none)."""
    return campaign(spark, data_dir).targets


def merged_artist_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cohorts sharing a top artist merged into one audience per
    artist, as the specification asks."""
    c = campaign(spark, data_dir)
    return tg.merged_artist_audiences(c.tops, c.cohorts)


def membership_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's membership report: each targeted cohort's listeners with a
    catalogued play, with the cohort's artist."""
    return campaign(spark, data_dir).membership


def membership_report_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of every cohort that has a top artist, with that artist."""
    return campaign(spark, data_dir).membership_documented


# ------------------------------------------------------------ notifications

def notification_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each notification's target cohorts as the job routes them, with one
    null route for untargeted artists."""
    return campaign(spark, data_dir).routes


def notification_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user each notification reaches under merged audiences, with
    their cohort and its artist."""
    c = campaign(spark, data_dir)
    return tg.notification_audience(c.reach, c.cohorts)


def unrouted_notification_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoted artists that top no cohort, so their notifications reach
    nobody through them."""
    c = campaign(spark, data_dir)
    return tg.unrouted_notification_artists(c.inputs.notification_artists, c.tops)


def notification_send_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience rows per valid notification, as the job counts them."""
    return campaign(spark, data_dir).send_counts


def notification_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched click rows per notification, as the job counts them."""
    return campaign(spark, data_dir).click_counts


def notification_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's click-through rates, also registered as the SQL view
    ``notification_ctr``."""
    campaign(spark, data_dir).ctr.createOrReplaceTempView("notification_ctr")
    return spark.table("notification_ctr")


def notification_ctr_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each notification's distinct audience that clicked it."""
    return campaign(spark, data_dir).ctr_documented


def top_notifications_by_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's top five, ranked in SQL over the ``notification_ctr`` view."""
    notification_ctr(spark, data_dir)
    return ev.top_notifications_sql(spark, "notification_ctr")


def top_notifications_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five notifications with the highest share of clicking audience."""
    return campaign(spark, data_dir).top_documented


def mean_top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign's headline figure: plain mean CTR of the documented top
    five."""
    return ev.mean_top_ctr(campaign(spark, data_dir).top_documented)


def pooled_top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-weighted CTR of the documented top five."""
    return ev.pooled_top_ctr(campaign(spark, data_dir).top_documented)


def mean_top_ctr_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figure of the job's own report: the plain mean CTR of its
    top five, repeated clicks counted."""
    return ev.mean_top_ctr(campaign(spark, data_dir).top)


def ctr_readings_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both readings of every valid notification side by side, to show where
    the job's counting (click rows, phantom sends, one cohort per artist)
    moves a notification's numbers."""
    c = campaign(spark, data_dir)
    compat = c.ctr.select("notification_id", F.col("sent").alias("compat_sent"),
                          F.col("clicked").alias("compat_clicked"),
                          F.col("ctr").alias("compat_ctr"))
    documented = c.ctr_documented.select(
        "notification_id", F.col("sent").alias("documented_sent"),
        F.col("clicked").alias("documented_clicked"), F.col("ctr").alias("documented_ctr"))
    return compat.join(documented, "notification_id", "left")


def holdout_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each notification's audience that clicked it after the last
    play day: the campaign scored out of sample, on clicks the cohorts could
    not have learned from."""
    c = campaign(spark, data_dir)
    later = ev.clicks_after_plays(c.valid_clicks_documented, c.plays)
    return ev.notification_ctr_documented(c.reach, c.cohorts, later)


def ctr_certainty(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Every notification's click-through rate with an interval, and how often
    it stays among the best five when users are resampled."""
    c = campaign(spark, data_dir)
    return certainty.ctr_certainty(c.ctr_documented, c.reach, c.cohorts, c.valid_clicks_documented, seed=seed)


def cohort_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each notification's CTR broken down by the cohorts it reached."""
    return campaign(spark, data_dir).cohort_ctr


def clicks_outside_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks by users a notification was not routed to: a measure of how
    much interest the targeting misses."""
    c = campaign(spark, data_dir)
    return ev.clicks_outside_audience(c.valid_clicks_documented, c.reach, c.cohorts)


def recipients_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's recipient report: per top-five notification, one row per
    play of each routed member, with the artist played."""
    return campaign(spark, data_dir).recipients


def recipients_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users each documented top-five notification was pushed to, with
    the artist it promoted to them."""
    return campaign(spark, data_dir).recipients_documented


def recipients_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed 20-row sample of the documented recipients for a quick look."""
    return ev.preview(campaign(spark, data_dir).recipients_documented)


# --------------------------------------------------------------------------
# DuckDB statements over the raw tables, stating what each report returns.

_BASE = f"{pl.VALID_PLAYS_CTE},\n{pl.PLAY_COUNTS_CTE},\n{sg.DOC_PAIRS_CTE},\n{sg.COMPAT_PAIRS_CTE}"
_COHORTS = f"{_BASE},\n{coh.rule_cohorts_cte()}"
_TARGETING = f"{_COHORTS},\n{tg.TARGETS_CTE},\n{tg.TOPS_CTE},\n{tg.NOTIFY_ROWS_CTE},\n" \
             f"{tg.ROUTES_CTE},\n{tg.REACH_CTE},\n{tg.AUDIENCE_CTE},\n{ev.VALID_IDS_CTE},\n" \
             f"{ev.VALID_CLICKS_CTE},\n{ev.VALID_CLICKS_DOC_CTE}"
_CTR = f"{_TARGETING},\n{ev.COMPAT_CTR_CTE},\n{ev.DOC_CTR_CTE},\n" \
       f"{ev.top_cte('compat_top', 'compat_ctr')},\n{ev.top_cte('doc_top', 'doc_ctr')}"


def _with(ctes: str, select: str) -> str:
    """A statement from CTEs and a final select."""
    return f"WITH {ctes}\n{select}"


READ_PLAY_LOG_SQL = pl.VALID_PLAYS_SQL
REJECTED_PLAYS_SQL = pl.REJECTED_PLAYS_SQL
READ_NOTIFICATION_ARTISTS_SQL = _with(tg.NOTIFY_ROWS_CTE, "SELECT * FROM notify_rows")
READ_NOTIFICATION_CLICKS_SQL = "SELECT notification_id, user_id, click_date FROM notify_clicks"
VALID_NOTIFICATION_IDS_SQL = _with(f"{tg.NOTIFY_ROWS_CTE},\n{ev.VALID_IDS_CTE}",
                                   "SELECT * FROM valid_ids")
VALID_CLICKS_SQL = _with(f"{tg.NOTIFY_ROWS_CTE},\n{ev.VALID_IDS_CTE},\n{ev.VALID_CLICKS_CTE}",
                         "SELECT * FROM valid_clicks")
VALID_CLICKS_DOCUMENTED_SQL = _with(
    f"{tg.NOTIFY_ROWS_CTE},\n{ev.VALID_IDS_CTE},\n{ev.VALID_CLICKS_DOC_CTE}",
    "SELECT * FROM valid_clicks_doc")
PARSE_SONG_LINES_SQL = sg.PARSE_SONG_LINES_SQL
SONG_ARTIST_PAIRS_SQL = sg.SONG_ARTIST_PAIRS_SQL
SONG_METADATA_ISSUES_SQL = sg.SONG_METADATA_ISSUES_SQL
PLAY_COUNTS_SQL = pl.PLAY_COUNTS_SQL
USER_INDEX_SQL = _with(f"{_BASE},\n{ix.USER_INDEX_CTE}", "SELECT * FROM user_index")
SONG_INDEX_SQL = _with(f"{_BASE},\n{ix.SONG_INDEX_CTE}", "SELECT * FROM song_index")
RATING_TRIPLES_SQL = _with(
    f"{_BASE},\n{ix.USER_INDEX_CTE},\n{ix.SONG_INDEX_CTE}",
    """SELECT u.user_index, s.song_index, p.play_count AS rating
FROM play_counts p JOIN user_index u ON p.user_id = u.user_id
JOIN song_index s ON p.song_id = s.song_id""")
USER_LISTENING_PROFILE_SQL = _with(_BASE, pf.USER_LISTENING_PROFILE_SELECT)
ARTIST_PLAY_COUNTS_SQL = _with(_BASE, pf.ARTIST_PLAY_COUNTS_SELECT)
SONG_LISTENER_COUNTS_SQL = pl.SONG_LISTENER_COUNTS_SQL
UNCATALOGUED_SONG_PLAYS_SQL = _with(_BASE, pf.UNCATALOGUED_SONG_PLAYS_SELECT)
RULE_COHORTS_SQL = _with(_COHORTS, "SELECT user_id, cohort_id FROM cohorts")
COHORT_SIZES_SQL = _with(_COHORTS, """SELECT c.cohort_id, COUNT(*) AS members,
       COUNT(*) FILTER (WHERE c.user_id IN (
           SELECT v.user_id FROM valid_plays v JOIN doc_pairs d ON v.song_id = d.song_id))
           AS catalogued_members
FROM cohorts c GROUP BY c.cohort_id""")
COHORT_ARTIST_AFFINITY_SQL = _with(f"{_COHORTS},\n{tg.TOPS_CTE}",
                                   "SELECT cohort_id, artist_id, plays FROM doc_affinity")
COHORT_TOP_ARTIST_SQL = _with(f"{_COHORTS},\n{tg.TOPS_CTE}",
                              "SELECT cohort_id, artist_id, plays FROM tops")
COHORT_TARGETS_SQL = _with(f"{_COHORTS},\n{tg.TARGETS_CTE}",
                           "SELECT cohort_id, artist_id, plays FROM targets")
MERGED_ARTIST_AUDIENCES_SQL = _with(f"{_COHORTS},\n{tg.TOPS_CTE}", """
SELECT t.artist_id, COUNT(DISTINCT t.cohort_id) AS cohorts, COUNT(*) AS users
FROM tops t JOIN cohorts c ON t.cohort_id = c.cohort_id GROUP BY t.artist_id""")
MEMBERSHIP_REPORT_SQL = _with(f"{_COHORTS},\n{tg.TARGETS_CTE}", """
SELECT DISTINCT t.cohort_id, t.artist_id, c.user_id
FROM targets t JOIN cohorts c ON t.cohort_id = c.cohort_id
JOIN valid_plays v ON v.user_id = c.user_id
JOIN compat_pairs p ON p.song_id = v.song_id""")
MEMBERSHIP_REPORT_DOCUMENTED_SQL = _with(f"{_COHORTS},\n{tg.TOPS_CTE}", """
SELECT t.cohort_id, t.artist_id, c.user_id
FROM tops t JOIN cohorts c ON t.cohort_id = c.cohort_id""")
NOTIFICATION_ROUTES_SQL = _with(_TARGETING, "SELECT notification_id, cohort_id FROM routes")
NOTIFICATION_AUDIENCE_SQL = _with(_TARGETING, "SELECT * FROM audience")
UNROUTED_NOTIFICATION_ARTISTS_SQL = _with(_TARGETING, """
SELECT DISTINCT notification_id, artist_id FROM notify_rows
WHERE artist_id NOT IN (SELECT artist_id FROM tops)""")
NOTIFICATION_SEND_COUNTS_SQL = _with(_CTR, "SELECT notification_id, sent FROM sends")
NOTIFICATION_CLICK_COUNTS_SQL = _with(_CTR, "SELECT notification_id, clicked FROM click_counts")
NOTIFICATION_CTR_SQL = _with(_CTR, "SELECT * FROM compat_ctr")
NOTIFICATION_CTR_DOCUMENTED_SQL = _with(_CTR, "SELECT * FROM doc_ctr")
TOP_NOTIFICATIONS_BY_CTR_SQL = _with(_CTR, "SELECT * FROM compat_top")
TOP_NOTIFICATIONS_DOCUMENTED_SQL = _with(_CTR, "SELECT * FROM doc_top")
MEAN_TOP_CTR_SQL = _with(_CTR, """
SELECT COUNT(ctr) AS notifications, AVG(ctr) AS mean_ctr FROM doc_top""")
POOLED_TOP_CTR_SQL = _with(_CTR, """
SELECT CAST(SUM(sent) AS BIGINT) AS sent, CAST(SUM(clicked) AS BIGINT) AS clicked,
       CASE WHEN SUM(sent) > 0 THEN CAST(SUM(clicked) AS DOUBLE) / SUM(sent) END AS ctr
FROM doc_top""")
MEAN_TOP_CTR_COMPAT_SQL = _with(_CTR, """
SELECT COUNT(ctr) AS notifications, AVG(ctr) AS mean_ctr FROM compat_top""")
CTR_READINGS_COMPARED_SQL = _with(_CTR, """
SELECT c.notification_id, c.sent AS compat_sent, c.clicked AS compat_clicked,
       c.ctr AS compat_ctr, d.sent AS documented_sent, d.clicked AS documented_clicked,
       d.ctr AS documented_ctr
FROM compat_ctr c LEFT JOIN doc_ctr d ON c.notification_id = d.notification_id""")
HOLDOUT_CTR_SQL = _with(f"""{_CTR},
later_clicks AS (
    SELECT DISTINCT notification_id, user_id FROM valid_clicks_doc
    WHERE regexp_matches(click_date, '^[0-9]{{8}}$')
      AND click_date > (SELECT MAX(play_date) FROM valid_plays
                        WHERE regexp_matches(play_date, '^[0-9]{{8}}$')))""", """
SELECT a.notification_id, COUNT(*) AS sent, COUNT(k.user_id) AS clicked,
       CAST(COUNT(k.user_id) AS DOUBLE) / COUNT(*) AS ctr
FROM audience a LEFT JOIN later_clicks k
  ON a.notification_id = k.notification_id AND a.user_id = k.user_id
GROUP BY a.notification_id""")
COHORT_CTR_SQL = _with(_CTR, """
SELECT notification_id, cohort_id, sent, clicked, CAST(clicked AS DOUBLE) / sent AS ctr
FROM doc_cohort_ctr""")
CLICKS_OUTSIDE_AUDIENCE_SQL = _with(_CTR, """
SELECT v.notification_id, COUNT(*) AS outside_clicks, COUNT(DISTINCT v.user_id) AS outside_users
FROM valid_clicks_doc v
WHERE NOT EXISTS (SELECT 1 FROM audience a
                  WHERE a.notification_id = v.notification_id AND a.user_id = v.user_id)
GROUP BY v.notification_id""")
RECIPIENTS_REPORT_SQL = _with(f"""{_CTR},
top_routes AS (
    SELECT r.notification_id, r.cohort_id FROM routes r
    WHERE r.notification_id IN (SELECT notification_id FROM compat_top)),
played AS (
    SELECT t.notification_id, v.user_id, p.artist_id, t.cohort_id
    FROM top_routes t JOIN cohorts c ON t.cohort_id = c.cohort_id
    JOIN valid_plays v ON v.user_id = c.user_id
    JOIN compat_pairs p ON p.song_id = v.song_id)""", """
SELECT notification_id, user_id, artist_id FROM played
UNION ALL
SELECT t.notification_id, NULL, NULL FROM top_routes t
WHERE t.cohort_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM played p WHERE p.cohort_id = t.cohort_id)""")
RECIPIENTS_DOCUMENTED_SQL = _with(_CTR, """
SELECT a.notification_id, a.user_id, a.artist_id FROM audience a
WHERE a.notification_id IN (SELECT notification_id FROM doc_top)""")
RECIPIENTS_PREVIEW_SQL = _with(_CTR, """
SELECT CAST(row_number() OVER (ORDER BY notification_id, user_id) AS INTEGER) AS rank,
       notification_id, user_id, artist_id FROM (
    SELECT a.notification_id, a.user_id, a.artist_id FROM audience a
    WHERE a.notification_id IN (SELECT notification_id FROM doc_top)
    ORDER BY a.notification_id, a.user_id LIMIT 20)""")
