"""Session helpers.

The library never owns a session: every function takes DataFrames or a
SparkSession from the caller.  `build_session` is a convenience for scripts and
tests that want the settings the jobs were tuned with.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, turn joins with a
    # small measured side into broadcasts, and split skewed join partitions
    # (one station may hold a large share of all readings).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Calendar dates of receipt times are UTC dates.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files of lookup tables once they are unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (one entry per delivered line for the running counts)
    # lives in RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "meteoframe", master: str | None = None,
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's `spark.checkpoint.dir`.  Only a local-mode session
    without one (a laptop or a test) gets a fresh private folder of its own;
    a cluster session without one is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meteoframe-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder (e.g. on HDFS or object storage)")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for an intermediate table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
