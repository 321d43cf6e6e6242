"""Writers: keyed records, text lines, quarantine splits, ordered and per-destination output.

Batch writes commit as one Spark job; streaming writes go through the file sink or the
batch-commit helpers of :mod:`keyflow.streaming.delivery`. The Kafka writer needs Spark's Kafka
connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_records(df: DataFrame, path: str, mode: str = "append", partition_by: Sequence[str] = ()) -> None:
    """Append keyed records (at least ``key`` and ``value``) to a parquet topic folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_kafka(df: DataFrame, servers: str, topic: str | None = None) -> None:
    """Send records to Kafka; a ``topic`` column routes rows when ``topic`` is not given."""
    writer = df.select("key", "value", *(["topic"] if topic is None else [])).write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "append") -> None:
    """Write one text line per row, as a console consumer would print them."""
    df.select(F.col(column).cast("string")).write.mode(mode).text(path)


def split_valid(df: DataFrame, flag: Column | str) -> tuple[DataFrame, DataFrame]:
    """(rows whose flag is true, rows whose flag is false); null flags go to neither."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return df.where(f), df.where(~f)


def write_with_quarantine(df: DataFrame, flag: Column | str, out: str, quarantine: str, mode: str = "append") -> None:
    """Write accepted rows to ``out`` and rejected rows, unchanged, to ``quarantine``."""
    good, bad = split_valid(df, flag)
    good.write.mode(mode).parquet(out)
    bad.write.mode(mode).parquet(quarantine)


def write_in_order(df: DataFrame, path: str, order: Sequence[str], partitions: int | None = None, mode: str = "append") -> None:
    """Write rows so the files, read in name order, hold them in ``order``.

    Range partitioning sends contiguous ranges of the order to consecutive tasks, and each task
    sorts its range, so there is no single-task global sort.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in order]
    df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).write.mode(mode).parquet(path)


def write_by_destination(df: DataFrame, path: str, column: str = "topic", mode: str = "append") -> None:
    """One folder per destination value, e.g. ``topic=test.movies``."""
    df.write.mode(mode).partitionBy(column).parquet(path)


def write_rekeyed(df: DataFrame, path: str, key: str = "new_key", partitions: int | None = None, mode: str = "append") -> None:
    """Write records hash-partitioned by their new key, so each key lands in one output file set."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, F.col(key)).write.mode(mode).parquet(path)
