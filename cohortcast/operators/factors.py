"""Taste vectors and clusters: ALS factors, standardisation, k-means, nearest centre.

The solvers are MLlib's (blocked ALS, parallel k-means++ seeding); this module
prepares their inputs and turns their outputs back into plain tables.  Vectors
are ``array<float>`` / ``array<double>`` columns outside the ML stages so the
rest of the pipeline stays in ordinary Spark SQL expressions.

Model fitting makes several passes over its input, so the tables around the
solvers (play counts, rating triples, factors, scaled vectors) are stored in
the shared folder: every pass reads the same rows, and a lost executor
re-reads them rather than recomputing from the raw log.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StructField,
                               StructType)

from cohortcast.session import checkpoint_root

# Settings of the legacy cohort model.
ALS_RANK = 10
ALS_ITERATIONS = 5
ALS_REGULARISATION = 0.01
IMPLICIT_ALPHA = 1.0
KMEANS_K = 240
RATINGS_PER_BLOCK = 60_000_000
#: Up to this many ratings, the solver has a block per core; for more, this many blocks.
SMALL_LOG, FEW_BLOCKS = 1_000_000, 3
KMEANS_SEED = 1
KMEANS_ITERATIONS = 20
KMEANS_TOLERANCE = 1e-4
K_SWEEP = (180, 200, 230, 240, 260, 280, 300)


def fit_als(triples: DataFrame, rank: int = ALS_RANK, max_iter: int = ALS_ITERATIONS,
            reg_param: float = ALS_REGULARISATION, implicit: bool = False,
            alpha: float = IMPLICIT_ALPHA, seed: int = 1,
            blocks: int | None = None) -> ALSModel:
    """Factorise ``(user_index, song_index, rating)`` triples.

    Explicit feedback fits the play counts themselves; implicit feedback
    treats every rated pair as a preference of 1 with confidence
    ``1 + alpha * play_count`` and unrated pairs as preference 0.
    """
    # Factor blocks are checkpointed every other iteration in the shared
    # folder, so a lost executor replays at most two iterations.
    checkpoint_root(triples.sparkSession)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, implicitPrefs=implicit,
              alpha=alpha, seed=seed, userCol="user_index", itemCol="song_index",
              ratingCol="rating", nonnegative=False, checkpointInterval=2)
    # The solver evaluates its input more than once before it caches its
    # rating blocks; callers pass stored triples.
    ratings = triples.select("user_index", "song_index", F.col("rating").cast("float").alias("rating"))
    blocks = blocks or als_blocks(ratings.count(), ratings.sparkSession.sparkContext.defaultParallelism)
    return als.setNumUserBlocks(blocks).setNumItemBlocks(blocks).fit(ratings)


def als_blocks(ratings: int, cores: int) -> int:
    """Blocks of users and of songs for the solver, with at most about
    ``RATINGS_PER_BLOCK`` ratings in each.

    Every iteration sends nearly every vector to every block.  That costs little
    on a small log, which has a block per core; on a larger one it is most of
    what training moves, so there are no more blocks than memory asks for.
    """
    wanted = cores if ratings <= SMALL_LOG else min(cores, FEW_BLOCKS)
    return max(wanted, -(-ratings // RATINGS_PER_BLOCK))


def user_factors(model: ALSModel, users: DataFrame) -> DataFrame:
    """``(user_id, features)``: the model's vector of every indexed user."""
    factors = model.userFactors.select(F.col("id").alias("user_index"), "features")
    return users.select("user_id", "user_index").join(factors, "user_index").select(
        "user_id", "features")


def song_factors(model: ALSModel, songs: DataFrame) -> DataFrame:
    """``(song_id, features)``: the model's vector of every indexed song."""
    factors = model.itemFactors.select(F.col("id").alias("song_index"), "features")
    return songs.select("song_id", "song_index").join(factors, "song_index").select("song_id", "features")


@dataclass(frozen=True)
class Scaling:
    """Per-dimension mean and sample deviation, fitted on a set of vectors."""

    means: list[float]
    deviations: list[float]

    def transform(self, vectors: DataFrame, column: str, out: str = "scaled") -> DataFrame:
        """Replace ``column`` by ``out``: ``(x - mean) / deviation`` per
        dimension in double precision; a dimension without deviation gives 0."""
        elements = []
        for i, (mean, sd) in enumerate(zip(self.means, self.deviations)):
            x = F.col(column)[i].cast("double")
            elements.append((x - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0))
        others = [c for c in vectors.columns if c != column]
        return vectors.select(*others, F.array(*elements).cast("array<double>").alias(out))


def fit_scaling(vectors: DataFrame, column: str, dims: int) -> Scaling:
    """One aggregation pass: the mean and sample (n - 1) deviation of each of
    ``dims`` dimensions.  Only 2 x ``dims`` numbers reach the driver."""
    if not dims:
        return Scaling([], [])
    aggs = []
    for i in range(dims):
        x = F.col(column)[i].cast("double")
        aggs += [F.avg(x), F.stddev_samp(x)]
    row = vectors.agg(*aggs).first()
    means = [row[2 * i] if row[2 * i] is not None else 0.0 for i in range(dims)]
    sds = [row[2 * i + 1] if row[2 * i + 1] is not None else 0.0 for i in range(dims)]
    return Scaling(means, [0.0 if (s != s) else s for s in sds])


def standardize(vectors: DataFrame, column: str, dims: int, out: str = "scaled") -> DataFrame:
    """Z-score every dimension of ``column`` over all rows."""
    return fit_scaling(vectors, column, dims).transform(vectors, column, out)


def usable_vectors(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows whose vector is present, has no null element and has the most
    common length (ties to the longer); returns them and that length."""
    present = df.where(F.col(column).isNotNull()
                       & ~F.exists(column, lambda x: x.isNull()))
    lengths = (present.groupBy(F.size(column).alias("n")).count()
               .orderBy(F.desc("count"), F.desc("n")).limit(1).collect())
    if not lengths:
        return present.limit(0), 0
    dims = lengths[0]["n"]
    return present.where(F.size(column) == dims), dims


CENTRE_SCHEMA = StructType([
    StructField("cohort_id", IntegerType(), False),
    StructField("centre", ArrayType(DoubleType(), False), False),
])


def nearest_centre(points: DataFrame, vector: str, centres: DataFrame,
                   centre_id: str = "centre_id", centre_vector: str = "centre") -> DataFrame:
    """Add ``centre_id`` (nearest centre, ties to the smallest id) and
    ``distance`` (Euclidean) to every point; points are dropped only when
    there is no centre at all.

    The centres - a table bounded by the number of clusters - are collected
    once and shipped with the task; each Arrow batch of points is scored
    against them with numpy, one centre at a time, so memory stays at one
    batch of vectors whatever the number of centres.  Distances are exact
    differences in double precision, not the norm expansion, so near ties are
    resolved the same way a direct computation would.
    """
    rows = sorted(centres.select(centre_id, centre_vector).collect(), key=lambda r: r[0])
    id_type = centres.schema[centre_id].dataType
    schema = StructType(list(points.schema.fields) + [
        StructField(centre_id, id_type, True), StructField("distance", DoubleType(), True)])
    if not rows:
        return points.sparkSession.createDataFrame([], schema)
    ids = np.array([r[0] for r in rows])
    matrix = np.array([[float(x) for x in r[1]] for r in rows], dtype=np.float64)

    def score(batches):
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{centre_id: ids[:0], "distance": np.empty(0)})
                continue
            x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf[vector]])
            best = np.full(len(pdf), np.inf)
            arg = np.zeros(len(pdf), dtype=np.int64)
            for j in range(len(matrix)):
                d2 = ((x - matrix[j]) ** 2).sum(axis=1)
                closer = d2 < best
                best = np.where(closer, d2, best)
                arg = np.where(closer, j, arg)
            yield pdf.assign(**{centre_id: ids[arg], "distance": np.sqrt(best)})

    return points.mapInPandas(score, schema)


def fit_kmeans(vectors: DataFrame, column: str, k: int = KMEANS_K, seed: int = KMEANS_SEED,
               max_iter: int = KMEANS_ITERATIONS, tol: float = KMEANS_TOLERANCE) -> KMeansModel:
    """Euclidean k-means with parallel k-means++ seeding, for ``k`` of 2 or
    more.  Returns fewer than ``k`` centres when there are fewer distinct points."""
    if k < 2:
        raise ValueError(f"k-means needs at least 2 cohorts, not {k}")
    # The solver caches the vectors for its passes; callers pass stored vectors.
    features = vectors.select(array_to_vector(column).alias("features"))
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                initMode="k-means||", initSteps=2)
    return km.fit(features)


def model_centres(model: KMeansModel, spark) -> DataFrame:
    """``(cohort_id, centre)`` for the fitted centres (at most k rows)."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, CENTRE_SCHEMA)


def assign_cohorts(scaled: DataFrame, centres: DataFrame) -> DataFrame:
    """``(user_id, cohort_id)``: every user at its nearest centre, ties to the
    lower cohort id."""
    return nearest_centre(scaled.select("user_id", "scaled"), "scaled", centres,
                          centre_id="cohort_id").select("user_id", "cohort_id")


def within_cluster_cost(scaled: DataFrame, centres: DataFrame) -> DataFrame:
    """One row ``wssse``: total squared distance of every vector to its
    nearest centre."""
    near = nearest_centre(scaled.select("scaled"), "scaled", centres, centre_id="cohort_id")
    return near.agg(F.sum(F.col("distance") * F.col("distance")).alias("wssse"))
