"""Session construction and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "lapse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Session time zone is UTC because every timestamp in the data is zone-less
    (``timestamp_ntz``) and must never be shifted. Adaptive execution stays on so
    shuffle partitions are coalesced and skewed joins are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming de-duplication and join state grows with the data (no row is ever
        # too late), so it lives in RocksDB on local disk instead of the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage or write intermediate tables put them here, so every
    executor can read them back after a loss. A missing setting is an error on a
    cluster, where a machine-local fallback would break; a local-mode session without
    the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder and not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all "
                "executors before running jobs that checkpoint")
        # A local-mode session runs on one machine, so a fresh local folder is shared.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapse-checkpoints-"))
        folder = sc.getCheckpointDir()
    return folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint directory for one job's written tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/lapse-work/{purpose}-{uuid.uuid4().hex[:12]}"
