"""Session helpers: a local session for development and the shared work folder.

Jobs that must cut lineage or keep intermediate tables write them under the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must name
a shared file system; only a local session may fall back to a fresh folder of
its own.
"""

from __future__ import annotations

import contextlib
import contextvars
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "cohortcast", cores: str = "*",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Build (or reuse) a local session tuned for small data and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def cluster_settings(input_bytes: int, executor_cores: int,
                     max_partitions: int = 131072) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on a cluster
    with ``executor_cores`` cores in total.

    Scans read 512 MB splits.  Shuffles start with about one partition per GB
    of input - the first shuffle already follows map-side aggregation - at
    least two per core and at most ``max_partitions``, which bounds the driver's
    map-output tracking; adaptive execution then coalesces small partitions towards
    256 MB and splits skewed ones.  Streaming state lives in RocksDB so large
    per-key state does not sit on the JVM heap.
    """
    partitions = min(max_partitions, max(executor_cores * 2, -(-input_bytes // (1 << 30))))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(512 << 20),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local runs.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a
    machine-local temporary folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS or object store) before running cohortcast jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortcast-ckpt-"))
    return sc.getCheckpointDir()


_SCOPE: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar(
    "cohortcast_work_dirs", default=None)


@contextlib.contextmanager
def work_scope():
    """Collect the work folders created inside the block (in this thread), so
    a job can remove exactly the folders it made once it no longer needs them."""
    created: list[str] = []
    token = _SCOPE.set(created)
    try:
        yield created
    finally:
        _SCOPE.reset(token)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    created = _SCOPE.get()
    if created is not None:
        created.append(path)
    return path


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint root and
    return the table read back.

    Later passes scan the stored columns (with pruning, pushdown and size
    statistics) instead of recomputing the lineage, and a lost executor
    costs a re-read rather than a recomputation from the raw inputs.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_by(df: DataFrame, keys: list[str], name: str = "table") -> DataFrame:
    """:func:`materialize` in buckets of the first of ``keys``, sorted by all of them.

    Later joins and sums by that column read the buckets where they lie, so the
    table is not shuffled again.  ``df`` should come from
    ``repartition(shuffle_partitions(spark), keys[0])``, which gives every bucket one file.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    # Only tables of the catalog keep their buckets; the entry is not needed once it is read.
    table = f"cohortcast_{uuid.uuid4().hex}"
    (df.write.bucketBy(shuffle_partitions(spark), keys[0]).sortBy(*keys)
     .option("compression", "zstd").option("path", path).saveAsTable(table, format="parquet"))
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of parts that the session's shuffles have."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
