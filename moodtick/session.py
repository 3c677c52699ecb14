"""Session defaults and the shared folder that jobs write into.

Every job that materialises data (checkpoints, published tables, streaming
state) writes below the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so a lost executor never takes
intermediate results with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings a session built by this package starts with.  Shuffle partitions
# are sized for the machine; AQE coalesces small partitions, splits skewed
# ones and turns joins with a small measured side into broadcasts at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (first-seen ids, running counts, open windows) grows with
    # the data; RocksDB keeps it on local disk instead of executor heap and
    # checkpoints it to the shared folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "moodtick", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    a local-mode session without one gets a fresh folder of its own, the way a
    test harness would configure it; a cluster session must name a shared
    folder, since a machine-local one would vanish with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one job below the shared checkpoint folder.

    With ``fresh`` each call gets a new, empty folder, so reruns of a job never
    see each other's output; otherwise the folder is stable per job name, for
    outputs that later runs must replace or extend.
    """
    root = checkpoint_root(spark)
    name = f"{job}-{uuid.uuid4().hex[:12]}" if fresh else job
    return f"{root}/moodtick/{name}"


def freeze(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and
    return it read back.

    This cuts lineage like ``checkpoint()``, but computes the plan a single
    time (a checkpoint of an unpersisted plan runs it twice: once for the
    action, once to write the files) and stores compressed columns.  The
    folder is shared, so losing an executor does not lose the result.  Once it
    is written nothing reads the shuffle files behind it, so Spark frees them
    then; a job of many steps would otherwise fill the executors' disks.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)
