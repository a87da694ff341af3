"""Cohort tables that need no learned model, and cohort sizes.

``rule_cohorts`` gives every listener a stand-in cohort derived from their
favourite artist.  It is deterministic, so every cohort-based report can be
checked exactly against it, and it is cheap enough to serve as a baseline
segmentation next to the learned cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.indexing import dense_index
from cohortcast.operators.songs import pair_weights
from cohortcast.session import materialize, shuffle_partitions

DEFAULT_COHORTS = 240


def per_cohort(df: DataFrame) -> DataFrame:
    """Store a table of one row per cohort.  The planner then knows its size:
    a small one is broadcast and the users are not shuffled for the join, a
    large one is joined as any other table."""
    return materialize(df, "per-cohort")


def top_by(df: DataFrame, group: str, value: str, tie: str, keep: str | None = None) -> DataFrame:
    """Per ``group``, the row with the largest ``value``, ties to the smallest
    ``tie``.  A plain aggregation (min of a struct), so partial aggregation
    runs before the shuffle and no per-group sort is needed."""
    keep = keep or tie
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col(tie).alias("tie"),
                          F.col(keep).alias("keep")))
    return (df.groupBy(group).agg(best.alias("b"))
            .select(group, F.col("b.keep").alias(keep), (-F.col("b.neg")).alias(value)))


def user_artist_plays(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(user_id, artist_id, plays)``: matched (play, pair) rows per user and
    artist, with repeated metadata lines counted as often as they appear."""
    return (counts.join(pair_weights(pairs), "song_id")
            .groupBy("user_id", "artist_id")
            .agg(F.sum(F.col("play_count") * F.col("weight")).alias("plays")))


def listening(counts: DataFrame, pairs: DataFrame, compat_pairs: DataFrame) -> DataFrame:
    """``(user_id, artist_id, plays, compat_plays)``: ``user_artist_plays`` under
    both readings of the metadata.  Songs without a pair count 0 for a null
    artist, so users who played nothing else are not lost.

    Rows are dealt out by user, for storing in buckets: what is joined or summed by
    user later finds a user's rows in one place.
    """
    def marked(rows: DataFrame, documented: int) -> DataFrame:
        return rows.select("song_id", "artist_id", F.lit(documented).alias("weight"),
                           F.lit(1 - documented).alias("compat_weight"))

    weights = (marked(pairs, 1).unionByName(marked(compat_pairs, 0)).groupBy("song_id", "artist_id")
               .agg(F.sum("weight").alias("weight"), F.sum("compat_weight").alias("compat_weight")))

    def plays(weight: str) -> F.Column:
        return F.coalesce(F.col("play_count") * F.col(weight), F.lit(0))

    return (counts.join(weights, "song_id", "left")
            .select("user_id", "artist_id", plays("weight").alias("plays"), plays("compat_weight").alias("compat_plays"))
            .repartition(shuffle_partitions(counts.sparkSession), "user_id")
            .groupBy("user_id", "artist_id")
            .agg(F.sum("plays").alias("plays"), F.sum("compat_plays").alias("compat_plays")))


def favourite_artists(heard: DataFrame) -> DataFrame:
    """``(user_id, artist_id, plays)``: each user's most played artist, ties to
    the smallest artist id; null for users without a catalogued play.
    ``heard`` is a ``listening`` table."""
    artist = F.when(F.col("plays") > 0, F.col("artist_id")).alias("artist_id")
    return top_by(heard.select("user_id", artist, "plays"), "user_id", "plays", "artist_id")


def rule_cohorts(heard: DataFrame, n_cohorts: int = DEFAULT_COHORTS) -> DataFrame:
    """``(user_id, cohort_id)`` for every user of a ``listening`` table.

    The distinct favourite artists are numbered densely in code-point order
    from 0; a user's cohort is their favourite's number modulo ``n_cohorts``,
    and 0 for users without a catalogued play.
    """
    # One row per user, read twice (numbering and the final join), so written once.
    fav = materialize(favourite_artists(heard).select("user_id", "artist_id"), "favourites")
    ranked = dense_index(fav.where(F.col("artist_id").isNotNull()).select("artist_id").distinct(),
                         [F.asc("artist_id")], "rank")
    cohort = F.coalesce(F.pmod(F.col("rank"), F.lit(n_cohorts)), F.lit(0)).cast("int")
    return fav.join(ranked, "artist_id", "left").select("user_id", cohort.alias("cohort_id"))


def cohort_sizes(cohorts: DataFrame, heard: DataFrame | None = None) -> DataFrame:
    """``(cohort_id, members)``, plus ``catalogued_members`` - members with at
    least one valid play of a song that has a pair - when a ``listening`` table is
    given."""
    sizes = per_cohort(cohorts.groupBy("cohort_id").agg(F.count(F.lit(1)).alias("members")))
    if heard is None:
        return sizes
    listeners = heard.where(F.col("plays") > 0).select("user_id").distinct()
    catalogued = (cohorts.join(listeners, "user_id", "left_semi")
                  .groupBy("cohort_id").agg(F.count(F.lit(1)).alias("catalogued_members")))
    return (sizes.join(catalogued, "cohort_id", "left")
            .select("cohort_id", "members",
                    F.coalesce("catalogued_members", F.lit(0)).alias("catalogued_members")))


def cohort_agreement(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row comparing two cohort tables over their common users: ``users``,
    the Rand index and the adjusted Rand index (1 = identical groupings up to
    relabelling, about 0 = chance agreement).

    Both indices come from the contingency table of (cohort in a, cohort in
    b) sizes - at most one row per cohort pair - through pair counts
    ``n * (n - 1) / 2``; pairs of users are never formed.
    """
    both = a.select("user_id", F.col("cohort_id").alias("a")).join(
        b.select("user_id", F.col("cohort_id").alias("b")), "user_id")
    cells = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))

    def pairs(col):
        return F.sum(col * (col - 1) / 2)

    none = F.lit(None).cast("double")
    per_a = (cells.groupBy("a").agg(F.sum("n").alias("n"))
             .agg(none.alias("users"), none.alias("pab"), pairs(F.col("n")).alias("pa"),
                  none.alias("pb")))
    per_b = (cells.groupBy("b").agg(F.sum("n").alias("n"))
             .agg(none.alias("users"), none.alias("pab"), none.alias("pa"),
                  pairs(F.col("n")).alias("pb")))
    totals = cells.agg(F.sum("n").cast("double").alias("users"),
                       pairs(F.col("n")).alias("pab"), none.alias("pa"), none.alias("pb"))
    # three one-row sums side by side
    t = totals.unionByName(per_a).unionByName(per_b).agg(
        *[F.max(c).alias(c) for c in ("users", "pab", "pa", "pb")])
    all_pairs = F.col("users") * (F.col("users") - 1) / 2
    expected = F.try_divide(F.col("pa") * F.col("pb"), all_pairs)
    rand = F.try_divide(all_pairs + 2 * F.col("pab") - F.col("pa") - F.col("pb"), all_pairs)
    adjusted = F.try_divide(F.col("pab") - expected, (F.col("pa") + F.col("pb")) / 2 - expected)
    return t.select(F.col("users").cast("long").alias("users"),
                    F.when(all_pairs > 0, rand).alias("rand_index"),
                    F.when(((F.col("pa") + F.col("pb")) / 2 - expected) != 0, adjusted)
                    .otherwise(F.when(all_pairs > 0, F.lit(1.0))).alias("adjusted_rand_index"))


# DuckDB statements over the raw tables, stating what the functions above return.
def rule_cohorts_cte(n_cohorts: int = DEFAULT_COHORTS) -> str:
    """CTE ``cohorts(user_id, cohort_id)``; needs ``valid_plays`` and ``doc_pairs``."""
    return f"""fav_counts AS (
    SELECT user_id, artist_id, COUNT(*) AS n
    FROM valid_plays JOIN doc_pairs USING (song_id) GROUP BY user_id, artist_id),
fav AS (
    SELECT user_id, artist_id FROM (
        SELECT user_id, artist_id,
               row_number() OVER (PARTITION BY user_id ORDER BY n DESC, artist_id) AS rn
        FROM fav_counts) WHERE rn = 1),
fav_rank AS (
    SELECT artist_id, row_number() OVER (ORDER BY artist_id) - 1 AS r
    FROM (SELECT DISTINCT artist_id FROM fav)),
cohorts AS (
    SELECT u.user_id, CAST(COALESCE(r.r % {n_cohorts}, 0) AS INTEGER) AS cohort_id
    FROM (SELECT DISTINCT user_id FROM valid_plays) u
    LEFT JOIN fav f ON u.user_id = f.user_id
    LEFT JOIN fav_rank r ON f.artist_id = r.artist_id)"""
