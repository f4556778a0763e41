"""Spark session settings and the shared folder used for state and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (stamps are wall-clock text and
# timestamp_ntz, so no zone conversion happens anyway), ANSI arithmetic, AQE for
# runtime re-planning of joins, partition counts and skewed shuffles.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "binwise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: state and checkpoints must live on
    storage every executor and the driver see.  In local mode, where the
    machine's disk is the shared storage, an unset value is filled with a new
    folder so tests and single-machine runs work without configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for job state")
    folder = tempfile.mkdtemp(prefix="binwise-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A new path below the shared folder, for Spark to write to."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root}/binwise/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cluster_conf(input_bytes: int, input_per_partition: int = 2 << 30,
                 partition_bytes: int = 256 << 20, file_split_bytes: int = 512 << 20,
                 max_partitions: int = 50_000) -> dict[str, str]:
    """Settings sized for a run that reads ``input_bytes`` of Parquet.

    Jobs prune columns and filter before they shuffle, so the shuffle is
    sized at one partition per ``input_per_partition`` of input (between 200
    and ``max_partitions``); AQE then coalesces partitions to about
    ``partition_bytes`` and splits skewed ones, so a task holds little more
    than that before spilling.  Scans read files in splits of
    ``file_split_bytes``.
    """
    partitions = min(max_partitions, max(200, -(-input_bytes // input_per_partition)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(file_split_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }
