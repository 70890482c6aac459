"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins at
# run time (broadcasting a side only when its measured size is under the
# threshold) and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


# Target size of one shuffle partition and one input split on a cluster.
PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``:
    enough that no partition outgrows executor memory; adaptive execution
    coalesces the small ones at run time."""
    return max(8, -(-int(input_bytes) // partition_bytes))


def apply_recommended_conf(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Set the runtime SQL settings the jobs assume. With ``input_bytes``
    (the size of the largest table a job reads), also size the shuffle
    partitions and input splits for it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if input_bytes is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(PARTITION_BYTES))
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(PARTITION_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it, so on a cluster it
    must be a shared file system (HDFS, object store), never a local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "before running jobs that write tables"
            )
        # A single-machine session with no shared folder configured: use a
        # new private folder of this run.
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tripyard/{label}-{uuid.uuid4().hex[:12]}"
