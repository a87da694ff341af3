"""Play-log validation and the counts everything else is built on.

A play is usable when it names both a user and a song; the time fields are
carried but never needed.  Repeated plays are the signal, not dirt, so nothing
is deduplicated.  All downstream work starts from ``play_counts`` - one row per
(user, song) - which collapses the log (and any hot user, such as a shared
guest device) before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.session import materialize_by, shuffle_partitions

PLAY_COLUMNS = ["user_id", "played_at", "song_id", "play_date"]


def valid_plays(plays: DataFrame) -> DataFrame:
    """Plays with a non-null user and song; other nulls keep the row."""
    return (plays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
            .select(*PLAY_COLUMNS))


def played_between(plays: DataFrame, days: tuple[str, str]) -> DataFrame:
    """Plays dated from the first to the last of ``days``, as eight-digit text."""
    return plays.where(F.col("play_date").rlike(r"\A[0-9]{8}\z") & F.col("play_date").between(*days))


def rejected_plays(plays: DataFrame) -> DataFrame:
    """Rows ``valid_plays`` drops, unchanged, with the reason they were dropped."""
    user_null = F.col("user_id").isNull()
    song_null = F.col("song_id").isNull()
    reason = (F.when(user_null & song_null, "null_user_and_song")
              .when(user_null, "null_user")
              .otherwise("null_song"))
    return plays.where(user_null | song_null).select(*PLAY_COLUMNS, reason.alias("reason"))


def play_counts(plays: DataFrame) -> DataFrame:
    """``(user_id, song_id, play_count)``: valid plays per user and song.

    Partial aggregation combines each task's rows before the shuffle, so a
    user holding a large share of the log costs one row per song it played.
    """
    return (valid_plays(plays).groupBy("user_id", "song_id")
            .agg(F.count(F.lit(1)).alias("play_count")))


def play_counts_by_user(plays: DataFrame) -> DataFrame:
    """``play_counts``, stored in buckets of users: joins and sums by user read
    the table where it lies, so the log is shuffled by user only once."""
    parts = shuffle_partitions(plays.sparkSession)
    return materialize_by(play_counts(valid_plays(plays).repartition(parts, "user_id")),
                          ["user_id", "song_id"], "play-counts")


def song_listener_counts(counts: DataFrame) -> DataFrame:
    """``(song_id, plays, listeners)`` from ``play_counts``."""
    return counts.groupBy("song_id").agg(
        F.sum("play_count").alias("plays"),
        F.count(F.lit(1)).alias("listeners"))


def user_song_counts(counts: DataFrame) -> DataFrame:
    """``(user_id, plays, distinct_songs)`` from ``play_counts``."""
    return counts.groupBy("user_id").agg(
        F.sum("play_count").alias("plays"),
        F.count(F.lit(1)).alias("distinct_songs"))


def approx_song_listeners(plays: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``(song_id, listeners_approx)``: HyperLogLog++ estimate of listeners.

    Each song's sketch has a fixed size, so the estimate costs a bounded
    buffer per song however popular it is.  Plays are dealt out by song first, so
    a task holds the sketches of its own songs only, not one of every song.
    """
    return plays.repartition("song_id").groupBy("song_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("listeners_approx"))


# DuckDB statements over the raw tables, stating what the functions above return.
VALID_PLAYS_CTE = """valid_plays AS (
    SELECT user_id, played_at, song_id, play_date FROM play_log
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL)"""

PLAY_COUNTS_CTE = """play_counts AS (
    SELECT user_id, song_id, COUNT(*) AS play_count
    FROM valid_plays GROUP BY user_id, song_id)"""

VALID_PLAYS_SQL = f"WITH {VALID_PLAYS_CTE} SELECT * FROM valid_plays"

REJECTED_PLAYS_SQL = """
SELECT user_id, played_at, song_id, play_date,
       CASE WHEN user_id IS NULL AND song_id IS NULL THEN 'null_user_and_song'
            WHEN user_id IS NULL THEN 'null_user' ELSE 'null_song' END AS reason
FROM play_log WHERE user_id IS NULL OR song_id IS NULL"""

PLAY_COUNTS_SQL = f"WITH {VALID_PLAYS_CTE}, {PLAY_COUNTS_CTE} SELECT * FROM play_counts"

SONG_LISTENER_COUNTS_SQL = f"""WITH {VALID_PLAYS_CTE}
SELECT song_id, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners
FROM valid_plays GROUP BY song_id"""
