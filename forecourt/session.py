"""Spark session settings and the shared folder for lineage cuts and stored tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution to size shuffles and switch
# joins at runtime, zone-free timestamps, Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Category trees may have any number of nodes.
    "spark.sql.cteRecursionRowLimit": "-1",
    # Streaming state (replay removal keyed by line id, per-receipt versions)
    # grows with the number of keys, so it lives in RocksDB on local disk with
    # its changes checkpointed, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# Sale lines take some fifty times their shuffled, compressed size when they are sorted and grouped.
TASK_BYTES = 8 << 20


def fit_tasks(spark: SparkSession, path: str) -> None:
    """Size shuffles so that a task's memory stays the same however large the table at ``path`` is.

    Adaptive execution joins small partitions up to ``TASK_BYTES``, and there are enough
    of them to begin with.  Smaller tasks that the session asks for are kept.
    """
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    jvm = spark.sparkContext._jvm
    if jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(size)) > TASK_BYTES:
        spark.conf.set(size, str(TASK_BYTES))
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stored = files.getContentSummary(folder).getLength() if files.exists(folder) else 0
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored // (TASK_BYTES // 2)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(wanted))


def build_session(app: str = "forecourt", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go here, never to a machine-local
    folder.  The setting must be present; tests set their own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_path(spark: SparkSession, name: str, source_dir: str, params: object = None) -> str:
    """The folder under the shared folder where a job on one source keeps its state.

    It is the same for every run, so that a restarted job finds its progress.  With
    ``params``, runs with other parameters keep theirs apart.
    """
    source = hashlib.sha256((source_dir.rstrip("/") + ("" if params is None else f" {params}")).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{name}-{source}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for one run's stored tables."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
