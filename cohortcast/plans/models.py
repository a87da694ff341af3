"""Learned listener cohorts: play counts -> ALS taste vectors -> z-scores -> k-means.

``learn_cohorts`` runs the whole model once and returns every intermediate
table, so factors, scaled vectors, centres and cohorts of a report all come
from the same fit.  The report functions below take a session and a folder of
input tables, like those of ``cohortcast.plans.reports``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cohortcast.operators import factors as fx
from cohortcast.operators.cohorts import cohort_agreement
from cohortcast.operators import indexing as ix
from cohortcast.operators import plays as pl
from cohortcast.session import materialize, new_work_dir
from cohortcast.sources.readers import read_play_log, table_path


@dataclass(frozen=True)
class LearnedCohorts:
    factors: DataFrame   # user_id, features (array<float>)
    scaled: DataFrame    # user_id, scaled (array<double>)
    model: KMeansModel | None
    centres: DataFrame   # cohort_id, centre (array<double>)
    cohorts: DataFrame   # user_id, cohort_id


@dataclass(frozen=True)
class Ratings:
    """Play counts in the solver's form, stored for any number of trainings."""

    users: DataFrame     # user_id, distinct_songs, user_index
    songs: DataFrame     # song_id, listeners, song_index
    triples: DataFrame   # user_index, song_index, rating


def index_ratings(counts: DataFrame) -> Ratings:
    """Number the users and songs of ``play_counts`` and store the rating triples."""
    users, songs = ix.user_index(counts), ix.song_index(counts)
    return Ratings(users, songs, materialize(ix.rating_triples(counts, users, songs), "ratings"))


def learn_taste(counts: DataFrame, implicit: bool = False, seed: int = 1,
                rank: int = fx.ALS_RANK, max_iter: int = fx.ALS_ITERATIONS,
                reg_param: float = fx.ALS_REGULARISATION, alpha: float = fx.IMPLICIT_ALPHA,
                ratings: Ratings | None = None) -> tuple[DataFrame, DataFrame]:
    """``(user_id, features)`` and ``(song_id, features)``: one taste vector per
    user and per song of ``play_counts``; none without a play.  Several trainings on
    the same counts can share their ``ratings``."""
    if counts.isEmpty():
        spark = counts.sparkSession
        return (spark.createDataFrame([], "user_id string, features array<float>"),
                spark.createDataFrame([], "song_id string, features array<float>"))
    ratings = ratings or index_ratings(counts)
    model = fx.fit_als(ratings.triples, rank=rank, max_iter=max_iter, reg_param=reg_param,
                       implicit=implicit, alpha=alpha, seed=seed)
    return materialize(fx.user_factors(model, ratings.users)), fx.song_factors(model, ratings.songs)


def learn_factors(counts: DataFrame, implicit: bool = False, **settings) -> DataFrame:
    """``(user_id, features)``: the users' side of :func:`learn_taste`."""
    return learn_taste(counts, implicit, **settings)[0]


def scale_factors(factors: DataFrame, rank: int = fx.ALS_RANK) -> DataFrame:
    """``(user_id, scaled)``: every factor dimension z-scored over all users."""
    return materialize(fx.standardize(factors, "features", rank))


def learn_cohorts(counts: DataFrame, implicit: bool = False, k: int = fx.KMEANS_K,
                  seed: int = fx.KMEANS_SEED, als_seed: int = 1,
                  rank: int = fx.ALS_RANK, ratings: Ratings | None = None) -> LearnedCohorts:
    """The whole cohort model from play counts: ALS factors (explicit or
    implicit feedback), z-scores, k-means centres and each user's cohort."""
    factors = learn_factors(counts, implicit=implicit, seed=als_seed, rank=rank, ratings=ratings)
    scaled = scale_factors(factors, rank)
    if scaled.isEmpty():
        spark = counts.sparkSession
        return LearnedCohorts(factors, scaled, None, spark.createDataFrame([], fx.CENTRE_SCHEMA),
                              spark.createDataFrame([], "user_id string, cohort_id int"))
    model = fx.fit_kmeans(scaled, "scaled", k=k, seed=seed)
    centres = fx.model_centres(model, counts.sparkSession)
    cohorts = fx.assign_cohorts(scaled, centres)
    return LearnedCohorts(factors, scaled, model, centres, cohorts)


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts of the folder, stored once: indexing and the rating
    triples all read them."""
    return pl.play_counts_by_user(
        read_play_log(spark, table_path(data_dir, "play_log"), "parquet"))


def write_cohort_table(cohorts: DataFrame, path: str, run: str = "") -> DataFrame:
    """Write the cohort table once and return it read back, so every later
    report uses exactly the written rows.  ``run`` describes what the cohorts
    were learned from; it is stored with the table, as metadata of its column."""
    cohort = F.col("cohort_id").cast("int").alias("cohort_id", metadata={"run": run})
    cohorts.select("user_id", cohort).write.mode("overwrite").parquet(path)
    return cohorts.sparkSession.read.parquet(path)


# ------------------------------------------------------------------ reports

def als_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit-feedback taste vectors (rank 10, 5 iterations, reg 0.01)."""
    return learn_factors(_counts(spark, data_dir), implicit=False)


def als_implicit_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit-feedback taste vectors: confidence 1 + play_count."""
    return learn_factors(_counts(spark, data_dir), implicit=True)


def standardize_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit-feedback taste vectors z-scored per dimension, the clustering
    input."""
    return scale_factors(als_user_factors(spark, data_dir))


def kmeans_user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener's learned cohort (k-means, k 240, seed 1, on z-scored
    explicit-feedback vectors)."""
    return learn_cohorts(_counts(spark, data_dir)).cohorts


def cohort_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cohort_id, centre, members)`` for every non-empty learned cohort."""
    learned = learn_cohorts(_counts(spark, data_dir))
    members = learned.cohorts.groupBy("cohort_id").agg(F.count(F.lit(1)).alias("members"))
    return learned.centres.join(members, "cohort_id").select("cohort_id", "centre", "members")


SWEEP_SCHEMA = StructType([StructField("k", IntegerType(), False),
                           StructField("wssse", DoubleType(), True)])


def k_sweep_wssse(spark: SparkSession, data_dir: str,
                  ks: tuple[int, ...] = fx.K_SWEEP) -> DataFrame:
    """``(k, wssse)``: within-cohort squared distance for each k, all fitted on
    the same scaled vectors."""
    scaled = scale_factors(als_user_factors(spark, data_dir))
    if scaled.isEmpty():
        return spark.createDataFrame([], SWEEP_SCHEMA)
    rows = []
    for k in ks:
        model = fx.fit_kmeans(scaled, "scaled", k=k, seed=fx.KMEANS_SEED)
        cost = fx.within_cluster_cost(scaled, fx.model_centres(model, spark))
        rows.append(cost.select(F.lit(k).cast("int").alias("k"), "wssse"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return materialize(out)


def build_user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw plays to a written cohort table (explicit feedback, k 240, seed 1)."""
    learned = learn_cohorts(_counts(spark, data_dir), implicit=False)
    return write_cohort_table(learned.cohorts, new_work_dir(spark, "cohorts"))


def build_user_cohorts_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw plays to a written cohort table from implicit feedback."""
    learned = learn_cohorts(_counts(spark, data_dir), implicit=True)
    return write_cohort_table(learned.cohorts, new_work_dir(spark, "cohorts"))


def cohort_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the two feedback readings agree on who belongs together:
    adjusted Rand index between cohorts learned from explicit ratings and
    from implicit feedback (same k and seeds)."""
    counts = _counts(spark, data_dir)
    ratings = index_ratings(counts)
    explicit = learn_cohorts(counts, implicit=False, ratings=ratings).cohorts
    implicit = learn_cohorts(counts, implicit=True, ratings=ratings).cohorts
    return cohort_agreement(explicit, implicit)


#: First and last day of the two play windows that are compared.
STABILITY_WINDOWS = (("20260302", "20260315"), ("20260316", "20260329"))


def cohort_stability(spark: SparkSession, data_dir: str,
                     windows: tuple[tuple[str, str], ...] = STABILITY_WINDOWS) -> DataFrame:
    """``(users, ari)``: how much learned cohorts move over time, as the adjusted
    Rand index between the written cohort tables of two consecutive play windows.
    Plays without an eight-digit date are in neither window."""
    plays = read_play_log(spark, table_path(data_dir, "play_log"), "parquet")
    tables = []
    for first, last in windows:
        window = plays.where(F.col("play_date").rlike(r"\A[0-9]{8}\z")
                             & F.col("play_date").between(first, last))
        learned = learn_cohorts(pl.play_counts_by_user(window))
        tables.append(write_cohort_table(learned.cohorts, new_work_dir(spark, "cohorts")))
    return cohort_agreement(*tables).select(
        F.coalesce("users", F.lit(0).cast("long")).alias("users"),
        F.col("adjusted_rand_index").alias("ari"))


# ---------------------------------------------------------------- embeddings

def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vectors of the folder: id and embedding."""
    return spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")


def standardize_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(vec_id, scaled)``: z-scores of the stored vectors of the common length."""
    vectors, dims = fx.usable_vectors(_embeddings(spark, data_dir), "embedding")
    return fx.standardize(vectors, "embedding", dims).select("vec_id", "scaled")


CENTRE_IDS_BELOW = 8


def nearest_centre_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(vec_id, centre_id, distance)``: every usable vector's nearest centre,
    the centres being the usable vectors with ``vec_id < 8``."""
    vectors, _ = fx.usable_vectors(_embeddings(spark, data_dir), "embedding")
    centres = vectors.where(F.col("vec_id") < CENTRE_IDS_BELOW).select(
        F.col("vec_id").alias("centre_id"), F.col("embedding").alias("centre"))
    return fx.nearest_centre(vectors, "embedding", centres).select(
        "vec_id", "centre_id", "distance")


# DuckDB statements over the raw tables, stating what the embedding reports return.
_USABLE_VECTORS_CTE = """present AS (
    SELECT row_number() OVER () AS rid, vec_id, CAST(embedding AS DOUBLE[]) AS e
    FROM embeddings
    WHERE embedding IS NOT NULL AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL))),
common AS (
    SELECT len(e) AS n FROM present GROUP BY len(e) ORDER BY COUNT(*) DESC, len(e) DESC LIMIT 1),
usable AS (SELECT * FROM present WHERE len(e) = (SELECT n FROM common))"""

STANDARDIZE_EMBEDDINGS_SQL = f"""WITH {_USABLE_VECTORS_CTE},
cells AS (SELECT rid, vec_id, i, e[i] AS x FROM usable, range(1, (SELECT n FROM common) + 1) t(i)),
stats AS (SELECT i, AVG(x) AS m, STDDEV_SAMP(x) AS s FROM cells GROUP BY i)
SELECT vec_id, list(CASE WHEN s > 0 THEN (x - m) / s ELSE 0.0 END ORDER BY i) AS scaled
FROM cells JOIN stats USING (i) GROUP BY rid, vec_id"""

NEAREST_CENTRE_EMBEDDINGS_SQL = f"""WITH {_USABLE_VECTORS_CTE},
centres AS (SELECT vec_id AS centre_id, e AS c FROM usable WHERE vec_id < 8),
dists AS (
    SELECT u.rid, u.vec_id, c.centre_id,
           list_sum(list_transform(range(1, len(u.e) + 1),
                    lambda i: (u.e[i] - c.c[i]) * (u.e[i] - c.c[i]))) AS d2
    FROM usable u, centres c)
SELECT vec_id, centre_id, sqrt(d2) AS distance FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d2, centre_id) AS rn FROM dists)
WHERE rn = 1"""
