"""Session settings, output folders and size limits shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Upper bound, in bytes, for model-sized data shipped to every task
# (bases, weights, per-group parameters).  Larger inputs take the shuffle path
# or are rejected before any pass over the data starts.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024

# Upper bound, in numbers, for partial sums one pass may return to the
# driver.  k-means and IRWLS split their groups into several passes below it.
DRIVER_VALUES_LIMIT = 20_000_000


def build_session(master: str | None = None, app_name: str = "kernelframe", **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed joins are split at run time.  Timestamps are read and written in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``; a job never falls back to a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: kernelframe writes intermediate tables "
            "and checkpoints to that shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/kernelframe/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used where a stage is CPU-bound."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def default_parallelism(spark: SparkSession) -> int:
    """Partitions to spread row-wise numeric passes over."""
    return max(int(spark.sparkContext.defaultParallelism), 1)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
