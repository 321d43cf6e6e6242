"""Event-time windows and the no-grace late-record rule.

Windows are tumbling and epoch-aligned: ``[start, start + size)`` holds a record's timestamp.
A window closes for a whole topic partition as soon as a record of that partition carries a
timestamp at or after its end; records that arrive for a closed window are late and dropped.
This is stream time per partition, not Spark's query-wide watermark, so batch replay computes
it exactly with an ordered scan per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.aggregates import exact_sum
from keyflow.operators.scans import Running, offset_blocks, running

# Offsets per block of the per-partition stream-time scan.
STREAM_TIME_BLOCK_OFFSETS = 1 << 16


def window_bounds(ts: Column | str, size: str) -> tuple[Column, Column]:
    """(start, end) of the tumbling window of ``size`` holding ``ts``."""
    w = F.window(F.col(ts) if isinstance(ts, str) else ts, size)
    return w.start, w.end


def flag_late(
    counted: DataFrame,
    size: str,
    ts: str = "timestamp",
    grace_seconds: int = 0,
    block_offsets: int = STREAM_TIME_BLOCK_OFFSETS,
) -> DataFrame:
    """Add window_start, window_end, stream_time and late to counted records.

    ``stream_time`` is the highest timestamp among earlier records of the same topic partition in
    offset order; a record is late when its window end plus the grace is at or before it. The scan
    is split into offset blocks so a large partition is not one task.
    """
    start, end = window_bounds(ts, size)
    df = counted.withColumn("window_start", start).withColumn("window_end", end)
    df = running(
        df,
        keys=["topic", "partition"],
        order=[F.col("offset")],
        blocks=offset_blocks("partition", "offset", block_offsets),
        specs=[Running("stream_time", "max", F.col(ts), inclusive=False)],
    )
    closes = F.col("window_end") + F.make_dt_interval(secs=F.lit(grace_seconds))
    return df.withColumn("late", F.coalesce(closes <= F.col("stream_time"), F.lit(False)))


def windowed_sum(kept: DataFrame, key: str, value: str) -> DataFrame:
    """Sum and count of ``value`` per key and window over records already windowed."""
    return kept.groupBy(key, "window_start", "window_end").agg(
        exact_sum(value).alias("total"), F.count(F.lit(1)).alias("n")
    )
