"""Spark settings the jobs are designed for.

:func:`configure` applies them to a session builder. Sizes are parameters because they depend on
the cluster: shuffle partitions should keep each partition near the advisory size, and the input
split size bounds the memory of one scan task.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes of one shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024
# Bytes of parquet read by one scan task.
MAX_PARTITION_BYTES = 256 * 1024 * 1024


def settings(shuffle_partitions: int, checkpoint_dir: str | None = None) -> dict[str, str]:
    """The settings as a dict, for ``spark-submit --conf`` or a builder."""
    conf = {
        # Event times are UTC; windows and timestamps must not depend on the machine's zone.
        "spark.sql.session.timeZone": "UTC",
        # Adaptive execution: coalesce small shuffle partitions, broadcast tables found small at
        # run time, and split skewed join partitions.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(MAX_PARTITION_BYTES),
        # Streaming state for every key (word, device, record id) lives off-heap on local disk,
        # backed up to the checkpoint, rather than in executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Checkpoints written by the split scans are removed once no plan refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf


def configure(builder: SparkSession.Builder, shuffle_partitions: int, checkpoint_dir: str | None = None) -> SparkSession.Builder:
    """Apply :func:`settings` to a session builder."""
    for k, v in settings(shuffle_partitions, checkpoint_dir).items():
        builder = builder.config(k, v)
    return builder
