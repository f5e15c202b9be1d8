"""Session settings and shared working folders.

Jobs write their stored tables under the folder named by the session's
``spark.checkpoint.dir`` -- on a cluster that is shared storage every executor
can reach, and a cluster session without that setting is refused.  Only a
single-machine session (master ``local`` or ``local[...]``) gets a temporary
folder of its own instead.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  AQE re-plans joins from runtime
# sizes (turning a join with a small side into a broadcast only after measuring
# it), coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.javaCharsets": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs expect to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


# Size up to which AQE merges shuffle partitions.  Lines of one export file are so much
# alike that they take 20 to 30 times as much memory as in a shuffle file.
SHUFFLE_PARTITION_BYTES = 16 * 1024 * 1024


# Stored bytes of the raw tables for each shuffle partition.  A shuffle holds up to twice
# as much as the tables do.
STORED_BYTES_PER_PARTITION = SHUFFLE_PARTITION_BYTES // 2


def bound_partitions(spark: SparkSession, stored_bytes: int = 0) -> None:
    """Keep shuffle partitions small enough to sort in memory, for jobs that read
    ``stored_bytes``.

    AQE merges small partitions up to a set size, unless the session has a size of its
    own, but does not split those of a sort: shuffles over large tables start with more.
    """
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark.conf.get(key, "1b") == "1b":
        spark.conf.set(key, str(SHUFFLE_PARTITION_BYTES))
    key, needed = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", -(-stored_bytes // STORED_BYTES_PER_PARTITION)
    if needed > int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(key, str(needed))


# Target size of one task's input or shuffle partition: large enough that
# scheduling stays cheap, small enough to sort and aggregate in memory.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def scale_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of raw tables on a
    cluster with ``cores`` task slots.

    Scans split files into about 128 MiB pieces; the initial shuffle width
    gives every core at least two tasks and no partition more than the
    target size (AQE then merges small ones and splits skewed ones).
    """
    by_size = -(-input_bytes // TARGET_PARTITION_BYTES)
    partitions = max(2 * cores, by_size, 1)
    return {
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * TARGET_PARTITION_BYTES),
    }


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder when only that was set,
    and to a temporary folder when everything runs on one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if not base and (master == "local" or master.startswith("local[")):
        base = _single_machine_dir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "that every executor can reach"
        )
    return base.rstrip("/")


@cache
def _single_machine_dir() -> str:
    return tempfile.mkdtemp(prefix="ledgerloom-")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/ledgerloom/{label}-{uuid.uuid4().hex[:12]}"
