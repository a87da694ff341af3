"""From cohorts to artists, and from notifications to audiences.

Each cohort is matched to the artist its members play most.  A notification
promoting an artist then reaches that artist's cohort(s):

* the job's reading (``compat``) gives every artist a single cohort - the one
  playing it most - and discards other cohorts sharing that top artist;
* the specification's reading (``documented``) merges all cohorts sharing a top artist
  into one audience for that artist.

A user belongs to exactly one cohort, so audiences are never materialised to
count them: sizes come from summing cohort sizes, and clicks are matched
through the clicking user's cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.cohorts import cohort_sizes, per_cohort, top_by

#: Members of a cohort that are joined to its notifications in one group.
MEMBERS_PER_PART = 1_000_000


def cohort_artist_affinity(heard: DataFrame, cohorts: DataFrame, plays: str = "plays") -> DataFrame:
    """``(cohort_id, artist_id, plays)``: matched (play, pair) rows per cohort and
    artist.  Plays, not listeners; a duet credits each artist fully.

    ``heard`` is a ``listening`` table and ``plays`` the column of the reading
    that counts.
    """
    return (heard.where(F.col(plays) > 0).select("user_id", "artist_id", F.col(plays).alias("plays"))
            .join(cohorts.select("user_id", "cohort_id"), "user_id")
            .groupBy("cohort_id", "artist_id").agg(F.sum("plays").alias("plays")))


def cohort_top_artist(affinity: DataFrame) -> DataFrame:
    """``(cohort_id, artist_id, plays)``: each cohort's most played artist,
    ties to the smallest artist id."""
    return top_by(affinity, "cohort_id", "plays", "artist_id").select(
        "cohort_id", "artist_id", "plays")


def cohort_targets(affinity: DataFrame) -> DataFrame:
    """``(cohort_id, artist_id, plays)``: one cohort per top artist - the one with
    the most plays of it, ties to the lowest cohort id.  Other cohorts sharing
    that artist are left without a target, as in the legacy job."""
    tops = cohort_top_artist(affinity)
    return top_by(tops, "artist_id", "plays", "cohort_id").select(
        "cohort_id", "artist_id", "plays")


def merged_artist_audiences(tops: DataFrame, cohorts: DataFrame) -> DataFrame:
    """``(artist_id, cohorts, users)``: all cohorts sharing a top artist merged
    into one audience, sized by their members."""
    sizes = per_cohort(cohorts.groupBy("cohort_id").agg(F.count(F.lit(1)).alias("members")))
    return (tops.join(sizes, "cohort_id", "left")
            .groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("cohorts"),
                 F.coalesce(F.sum("members"), F.lit(0)).cast("long").alias("users")))


def membership_compat(targets: DataFrame, cohorts: DataFrame, heard: DataFrame) -> DataFrame:
    """``(cohort_id, artist_id, user_id)`` for target cohorts, listing only
    members with a valid play of a song that has a pair (the job's report)."""
    listeners = heard.where(F.col("compat_plays") > 0).select("user_id").distinct()
    members = cohorts.join(listeners, "user_id", "left_semi")
    return (members.join(targets.select("cohort_id", "artist_id"), "cohort_id")
            .select("cohort_id", "artist_id", "user_id"))


def membership_documented(tops: DataFrame, cohorts: DataFrame) -> DataFrame:
    """``(cohort_id, artist_id, user_id)`` for every member of every cohort that
    has a top artist, including members without a catalogued play."""
    return (cohorts.join(tops.select("cohort_id", "artist_id"), "cohort_id")
            .select("cohort_id", "artist_id", "user_id"))


def complete_notification_artists(notification_artists: DataFrame) -> DataFrame:
    """Notification-artist rows with both fields present."""
    return (notification_artists
            .where(F.col("notification_id").isNotNull() & F.col("artist_id").isNotNull())
            .select("notification_id", "artist_id"))


def notification_routes(notification_artists: DataFrame, targets: DataFrame) -> DataFrame:
    """``(notification_id, cohort_id)``: the target cohort of each promoted
    artist, null for artists no cohort targets; all untargeted rows of a
    notification collapse into one null route."""
    rows = complete_notification_artists(notification_artists)
    return (rows.join(targets.select("artist_id", "cohort_id"), "artist_id", "left")
            .select("notification_id", "cohort_id").distinct())


def notification_reach(notification_artists: DataFrame, tops: DataFrame) -> DataFrame:
    """``(notification_id, cohort_id, artist_id)``: every cohort whose top artist
    a notification promotes (merged audiences).  Unique per (notification,
    cohort), since a cohort has one top artist."""
    rows = complete_notification_artists(notification_artists).distinct()
    return (rows.join(tops.select("cohort_id", "artist_id"), "artist_id")
            .select("notification_id", "cohort_id", "artist_id"))


def notification_audience(reach: DataFrame, cohorts: DataFrame,
                          members_per_part: int = MEMBERS_PER_PART) -> DataFrame:
    """``(notification_id, user_id, cohort_id, artist_id)``: one row per user a
    notification reaches.

    Cohort ids are few and a cohort can hold a large share of all users, so
    joining on the cohort alone would give a handful of huge tasks.  A cohort's
    members are therefore dealt, by a hash of the user, into as many parts as its
    size asks for, and its reach rows are repeated once per part.
    """
    parts = cohort_sizes(cohorts).select(
        "cohort_id", F.ceil(F.col("members") / members_per_part).cast("int").alias("__parts"))
    members = cohorts.join(parts, "cohort_id").select(
        "user_id", "cohort_id", F.pmod(F.xxhash64("user_id"), F.col("__parts")).cast("int").alias("__part"))
    repeated = reach.join(parts, "cohort_id").select(
        "notification_id", "cohort_id", "artist_id",
        F.explode(F.sequence(F.lit(0), F.col("__parts") - 1)).alias("__part"))
    return (members.join(repeated, ["cohort_id", "__part"])
            .select("notification_id", "user_id", "cohort_id", "artist_id"))


def unrouted_notification_artists(notification_artists: DataFrame, tops: DataFrame) -> DataFrame:
    """``(notification_id, artist_id)``: promoted artists that top no cohort."""
    rows = complete_notification_artists(notification_artists).distinct()
    return rows.join(tops.select("artist_id"), "artist_id", "left_anti").select(
        "notification_id", "artist_id")


# DuckDB statements, stating what the functions above return.  They need the
# CTEs valid_plays, play_counts, doc_pairs / compat_pairs and cohorts.
def affinity_cte(name: str, pairs: str) -> str:
    return f"""{name} AS (
    SELECT c.cohort_id, p.artist_id, COUNT(*) AS plays
    FROM valid_plays v JOIN cohorts c ON v.user_id = c.user_id
    JOIN {pairs} p ON v.song_id = p.song_id
    GROUP BY c.cohort_id, p.artist_id)"""


def top_artist_cte(name: str, affinity: str) -> str:
    return f"""{name} AS (
    SELECT cohort_id, artist_id, plays FROM (
        SELECT *, row_number() OVER (PARTITION BY cohort_id ORDER BY plays DESC, artist_id) AS rn
        FROM {affinity}) WHERE rn = 1)"""


TARGETS_CTE = f"""{affinity_cte('compat_affinity', 'compat_pairs')},
{top_artist_cte('compat_tops', 'compat_affinity')},
targets AS (
    SELECT cohort_id, artist_id, plays FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY plays DESC, cohort_id) AS rn
        FROM compat_tops) WHERE rn = 1)"""

TOPS_CTE = f"""{affinity_cte('doc_affinity', 'doc_pairs')},
{top_artist_cte('tops', 'doc_affinity')}"""

NOTIFY_ROWS_CTE = """notify_rows AS (
    SELECT notification_id, artist_id FROM notify_artists
    WHERE notification_id IS NOT NULL AND artist_id IS NOT NULL)"""

ROUTES_CTE = """routes AS (
    SELECT DISTINCT n.notification_id, t.cohort_id
    FROM notify_rows n LEFT JOIN targets t ON n.artist_id = t.artist_id)"""

REACH_CTE = """reach AS (
    SELECT DISTINCT n.notification_id, t.cohort_id, t.artist_id
    FROM notify_rows n JOIN tops t ON n.artist_id = t.artist_id)"""

AUDIENCE_CTE = """audience AS (
    SELECT r.notification_id, c.user_id, c.cohort_id, r.artist_id
    FROM reach r JOIN cohorts c ON r.cohort_id = c.cohort_id)"""
