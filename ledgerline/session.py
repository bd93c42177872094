"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime broadcast
# decisions, skew-join splitting, partition coalescing), UTC wall clock and
# ANSI arithmetic so overflow fails instead of wrapping.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}

WORK_DIR_CONF = "ledgerline.work.dir"

MIB = 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Partition sizing for a run over ``input_bytes`` of parquet on ``total_cores`` task slots.

    Scans are split into ``partition_bytes`` pieces.  Shuffles start with
    enough partitions for every reducer to take about ``partition_bytes`` of
    the input (at least two waves of tasks), and
    adaptive execution coalesces them to the same advisory size once the
    real sizes are known.  A partition more than four times that size, and
    over 1 GiB, counts as skewed and is split in joins.
    """
    if input_bytes < 0 or total_cores < 1 or partition_bytes < MIB:
        raise ValueError("need input_bytes >= 0, total_cores >= 1 and partition_bytes >= 1 MiB")
    partitions = -(-input_bytes // partition_bytes)
    partitions = max(partitions, 2 * total_cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(max(4 * partition_bytes, 1024 * MIB)),
    }


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs assume."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def local_session(app_name: str = "ledgerline", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder under which jobs write tables and checkpoints.

    Order of preference: ``ledgerline.work.dir``, the cluster's
    ``spark.checkpoint.dir``, the context's checkpoint folder.  Only when none
    is set, and only in a local session, is a private temporary folder created and
    registered as the checkpoint folder; a cluster's machines would each see their own.
    """
    conf = spark.conf
    for key in (WORK_DIR_CONF, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a folder that all machines share")
    folder = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(folder)
    conf.set(WORK_DIR_CONF, folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared working folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"
