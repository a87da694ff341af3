"""Dense 0-based numbering of ids by a sort order, without a single-task window.

The factorisation needs integer ids.  ``StringIndexer`` would pull every
distinct id to the driver, and a global ``row_number()`` window would sort all
ids in one task.  Instead the ids are range-partitioned by the sort key and
each row's index is its position inside its range plus the number of rows in
all earlier ranges:

1. range-partition, sort within partitions and write the ranges as a Parquet
   table in the shared folder, one file per range, each row tagged with its
   range number;
2. count rows per range (one small row per range);
3. add each range's offset (a broadcast of at most one row per range) to the
   row's position inside its file (Parquet's row index).

Ids are never hashed, so two users never share an index.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortcast.session import new_work_dir

_PID = "__range"
_POS = "__pos"


def dense_index(df: DataFrame, order: list[Column], index_col: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``index_col``, the 0-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key), so the result
    is exact and deterministic: indices are 0..n-1 with no gaps or repeats.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, "ranges")
    # The range partitioner samples its input in a job of its own; keep the
    # input so the sampling and the write do not both recompute it.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    # Each range is written by one task as one file (never split by a row
    # cap), tagged with its range number, so a row's position in its file is
    # its position in its range.
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .withColumn(_PID, F.spark_partition_id())
     .write.option("maxRecordsPerFile", 0).parquet(path))
    df.unpersist()
    stored = spark.read.parquet(path)
    positioned = stored.select("*", F.col("_metadata.row_index").alias(_POS))
    sizes = positioned.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    # One row per range: a running sum over at most n rows.
    offsets = sizes.select(
        _PID,
        F.coalesce(F.sum("__n").over(
            Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__offset"))
    return (positioned.join(F.broadcast(offsets), _PID)
            .withColumn(index_col, (F.col("__offset") + F.col(_POS)).cast("int"))
            .drop(_PID, _POS, "__offset"))


def user_index(counts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``(user_id, distinct_songs, user_index)``: most distinct songs first,
    ties by user id in code-point order."""
    users = counts.groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_songs"))
    return dense_index(users, [F.desc("distinct_songs"), F.asc("user_id")],
                       "user_index", num_partitions).select(
        "user_id", "distinct_songs", "user_index")


def song_index(counts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``(song_id, listeners, song_index)``: most listeners first, ties by song
    id in code-point order."""
    songs = counts.groupBy("song_id").agg(F.count(F.lit(1)).alias("listeners"))
    return dense_index(songs, [F.desc("listeners"), F.asc("song_id")],
                       "song_index", num_partitions).select(
        "song_id", "listeners", "song_index")


def rating_triples(counts: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """``(user_index, song_index, rating)``: ``play_counts`` in index form."""
    return (counts.join(users.select("user_id", "user_index"), "user_id")
            .join(songs.select("song_id", "song_index"), "song_id")
            .select("user_index", "song_index", F.col("play_count").alias("rating")))


# DuckDB statements over the raw tables, stating what the functions above return.
USER_INDEX_CTE = """user_index AS (
    SELECT user_id, distinct_songs,
           CAST(row_number() OVER (ORDER BY distinct_songs DESC, user_id) - 1 AS INTEGER)
               AS user_index
    FROM (SELECT user_id, COUNT(*) AS distinct_songs FROM play_counts GROUP BY user_id))"""

SONG_INDEX_CTE = """song_index AS (
    SELECT song_id, listeners,
           CAST(row_number() OVER (ORDER BY listeners DESC, song_id) - 1 AS INTEGER)
               AS song_index
    FROM (SELECT song_id, COUNT(*) AS listeners FROM play_counts GROUP BY song_id))"""
