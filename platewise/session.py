"""Spark session settings and the shared working folder of a run.

Jobs that write tables or cut lineage need a folder every executor can reach. The cluster names
it in ``spark.checkpoint.dir``; this module reads it from the session. Only a local session may leave it out;
it gets a folder under its warehouse.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: UTC session time, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Target size of one shuffle partition after adaptive coalescing; fits an executor core's
# share of memory with room for aggregation buffers and sort.
PARTITION_BYTES = 256 * 1024 * 1024


def partition_conf(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Shuffle settings for an input of ``input_bytes`` (the Parquet size of the largest table).

    Adaptive execution starts from one shuffle partition per ``partition_bytes`` of input
    (never fewer than 200) and coalesces small ones down to ``partition_bytes``, so the same
    jobs run with few partitions on small data and tens of thousands on very large data.
    Scan splits stay at ``partition_bytes`` too.
    """
    initial = max(200, -(-int(input_bytes) // int(partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "platewise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the plans are written for."""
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


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context). When neither
    is set, a local session gets one under ``spark.sql.warehouse.dir``; on a cluster that folder may
    lie on one machine only, so it raises ``ValueError``.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_platewise_checkpoints"
    sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Root folder of job exports: ``platewise.output.dir`` if set, else under the checkpoint root."""
    configured = spark.conf.get("platewise.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/platewise-exports"


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of a job; never an existing path, so nothing is overwritten."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    base = (root or output_root(spark)).rstrip("/")
    return f"{base}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"
