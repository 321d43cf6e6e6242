"""Keyed aggregates: cumulative sums, running changelogs and changelog-to-table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scans import Running, running


def exact_sum(value: Column | str) -> Column:
    """Sum of whole numbers as a long.

    Adds up as decimals, so only a total that doesn't fit raises, not a partial sum on the way to
    it, which depends on how rows are split into tasks.
    """
    column = F.col(value) if isinstance(value, str) else value
    return F.sum(column.cast("decimal(38,0)")).cast("long")


def sum_by_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Sum of ``value`` per key; totals never expire.

    Partial sums per task precede the shuffle, so a hot key costs one row per task. Overflow
    raises under ANSI mode rather than wrapping.
    """
    return df.groupBy(key).agg(exact_sum(value).alias(out))


def running_changelog(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    blocks: Sequence[Column],
    value: Column,
    out: str = "total",
) -> DataFrame:
    """The series of totals each key passes through, one row per input row.

    Totals are longs, added up as decimals: only a total that doesn't fit raises.
    """
    totals = running(df, keys, order, blocks, [Running(out, "sum", value.cast("decimal(38,0)"))])
    return totals.withColumn(out, F.col(out).cast("long"))


def latest_by_key(
    df: DataFrame,
    key: str,
    order: Column,
    payload: Sequence[str],
    deleted: Column,
) -> DataFrame:
    """Turn a changelog into a table: per key the last row in ``order`` wins.

    ``deleted`` marks rows that remove the key; keys whose last row is a delete are absent.
    ``max_by`` aggregates map-side first, so a key with many versions costs one row per task.
    """
    last = F.max_by(F.struct(deleted.alias("_del"), *[F.col(c) for c in payload]), order)
    return (
        df.groupBy(key)
        .agg(last.alias("_last"))
        .where(~F.col("_last._del"))
        .select(key, *[F.col(f"_last.{c}").alias(c) for c in payload])
    )
