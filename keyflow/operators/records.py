"""Record-level operators over the topic envelope.

The envelope has the columns of Spark's Kafka source: ``key binary, value binary, topic string,
partition int, offset long, timestamp timestamp``. A record is identified by
(topic, partition, offset); exports may hold exact copies of a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.codecs import byte_length

RECORD_ID = ("topic", "partition", "offset")
ENVELOPE = ("key", "value", "topic", "partition", "offset", "timestamp")


def distinct_records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record, projected to ``columns`` (the whole envelope by default).

    Copies of a record are equal in every column, so a ``distinct`` over a projection that keeps
    the record id is exact. It plans as a hash aggregate with a map-side partial step, so copies
    within a task collapse before the shuffle, and record ids are unique, so no key is hot.
    """
    cols = list(columns) if columns is not None else list(ENVELOPE)
    for c in RECORD_ID:
        if c not in cols:
            cols.append(c)
    return df.select(*cols).distinct()


def rekey(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Replace the record key by an expression over the record."""
    return df.withColumn(name, key)


def flat_map_values(df: DataFrame, values: Column, name: str = "value", position: str | None = None) -> DataFrame:
    """One row per element of an array expression, keeping the other columns."""
    if position is None:
        return df.select("*", F.explode(values).alias(f"_{name}")).drop(name).withColumnRenamed(f"_{name}", name)
    return (
        df.select("*", F.posexplode(values).alias(position, f"_{name}"))
        .drop(name)
        .withColumnRenamed(f"_{name}", name)
    )


def drop_null_records(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Records that have both a key and a value, as a keyed reduce or join needs."""
    return df.where(F.col(key).isNotNull() & F.col(value).isNotNull())


def record_sizes(df: DataFrame, limit: int) -> DataFrame:
    """Size of key plus value in bytes per record, and whether it is within ``limit``."""
    size = byte_length("key") + byte_length("value")
    return df.select(
        "topic", "partition", "offset",
        size.alias("size"),
        (size <= F.lit(limit)).alias("accepted"),
    )


def next_offsets(df: DataFrame) -> DataFrame:
    """Per topic partition: the offset after the last record and the number of records.

    Expects one row per record.
    """
    return df.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def from_positions(df: DataFrame, positions: dict[int, int]) -> DataFrame:
    """Records at or after a saved start offset per partition; other partitions from the start.

    The positions are a handful of numbers per topic, so they become one literal predicate that
    the parquet scan can use, instead of a join.
    """
    if not positions:
        return df
    cond = None
    for p, start in sorted(positions.items()):
        term = (F.col("partition") == F.lit(p)) & (F.col("offset") < F.lit(start))
        cond = term if cond is None else cond | term
    return df.where(~cond)


def deliver_by_key(df: DataFrame, key: str, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Lay out rows so that one consumer per key reads that key's rows in ``order``.

    A key's rows fill consecutive partitions, written as consecutive files, in ``order``. A key that
    holds much of the data spans several of them, so no task sorts it whole.
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return df.repartitionByRange(int(n), key, *order).sortWithinPartitions(key, *order)


def dedupe_by_identity(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Drop re-sent rows by identity columns, whatever their content."""
    return df.dropDuplicates(list(ids))
