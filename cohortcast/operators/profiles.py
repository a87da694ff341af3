"""Listener, artist and song activity measures over the play counts.

Distinct counts are computed in two aggregation levels (first per key and
user, then per key), each with partial aggregation, so a popular artist or
song never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.plays import user_song_counts
from cohortcast.operators.songs import catalogued_songs, pair_weights


def artist_user_plays(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(artist_id, user_id, plays)``: matched (play, pair) rows per artist and
    listener; a duet credits every artist and a repeated line counts twice."""
    return (counts.join(pair_weights(pairs), "song_id")
            .groupBy("artist_id", "user_id")
            .agg(F.sum(F.col("play_count") * F.col("weight")).alias("plays")))


def artist_play_counts(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(artist_id, plays, listeners)`` for every artist with a matched play."""
    return artist_user_plays(counts, pairs).groupBy("artist_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"))


def approx_artist_listeners(plays: DataFrame, pairs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``(artist_id, listeners_approx)``: a HyperLogLog++ estimate per artist.

    The (user, artist) matches are never deduplicated; each artist carries a
    fixed-size sketch, however many listeners it has.  Matches are dealt out by
    artist first, so a task holds the sketches of its own artists only.
    """
    matched = plays.join(pairs.select("song_id", "artist_id").distinct(), "song_id")
    return matched.repartition("artist_id").groupBy("artist_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("listeners_approx"))


def user_listening_profile(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(user_id, plays, distinct_songs, distinct_artists)`` per listener;
    ``distinct_artists`` counts catalogued artists of the songs played."""
    artists = (counts.select("user_id", "song_id")
               .join(pairs.select("song_id", "artist_id").distinct(), "song_id")
               .select("user_id", "artist_id").distinct()
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_artists")))
    return (user_song_counts(counts).join(artists, "user_id", "left")
            .select("user_id", "plays", "distinct_songs",
                    F.coalesce("distinct_artists", F.lit(0)).alias("distinct_artists")))


def uncatalogued_song_plays(counts: DataFrame, lines: DataFrame) -> DataFrame:
    """``(song_id, plays, listeners)`` for played songs that no metadata line
    names as its first field."""
    return (counts.join(catalogued_songs(lines), "song_id", "left_anti")
            .groupBy("song_id")
            .agg(F.sum("play_count").alias("plays"), F.count(F.lit(1)).alias("listeners")))


# DuckDB statements, stating what the functions above return.  They need the
# CTEs valid_plays, play_counts and doc_pairs.
USER_LISTENING_PROFILE_SELECT = """
SELECT v.user_id, COUNT(*) AS plays, COUNT(DISTINCT v.song_id) AS distinct_songs,
       COALESCE(MAX(a.n), 0) AS distinct_artists
FROM valid_plays v LEFT JOIN (
    SELECT p.user_id, COUNT(DISTINCT d.artist_id) AS n
    FROM play_counts p JOIN doc_pairs d ON p.song_id = d.song_id GROUP BY p.user_id) a
  ON v.user_id = a.user_id
GROUP BY v.user_id"""

ARTIST_PLAY_COUNTS_SELECT = """
SELECT d.artist_id, COUNT(*) AS plays, COUNT(DISTINCT v.user_id) AS listeners
FROM valid_plays v JOIN doc_pairs d ON v.song_id = d.song_id GROUP BY d.artist_id"""

UNCATALOGUED_SONG_PLAYS_SELECT = """
SELECT song_id, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners
FROM valid_plays
WHERE song_id NOT IN (SELECT string_split(line, ',')[1] FROM song_meta_lines)
GROUP BY song_id"""
