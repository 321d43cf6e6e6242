"""Stream-table joins.

* :func:`versioned_join`: each stream row meets the table version that was current for its key
  when the row arrived. Later table changes never revise earlier rows, and a row that arrives
  before the key's first version, or after a delete, finds nothing. This is an as-of join: both
  sides are tagged and unioned, ordered by (time, table side first, tie-breakers), and a split
  ordered scan carries the latest table version forward to each stream row.
* :func:`lookup_join`: each stream row meets the final state of a keyed table, with no time
  alignment, through a key computed from the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scans import RangeBlocks, Running, running, time_blocks

def versioned_join(
    table: DataFrame,
    stream: DataFrame,
    key: str,
    time: str,
    table_order: Sequence[str],
    stream_order: Sequence[str],
    payload: Sequence[str],
    deleted: str,
    block_seconds: int | None = None,
) -> DataFrame:
    """Stream rows with ``version`` (the current table row as a struct, or null) and ``seen``.

    ``table`` holds changes: ``key``, ``time``, the order columns, ``payload`` columns and a
    boolean ``deleted``. ``stream`` holds ``key``, ``time`` and its order columns plus anything
    else, which is kept. ``version`` is null when the key has no current version; ``seen`` tells
    whether any version was set before the row, so a caller can tell "not yet" from "deleted".

    The scan is split into range-partitioned blocks of (key, time, side, ties), bounded in size
    however hot a key or busy an hour is; ``block_seconds`` uses fixed event-time blocks instead.
    """
    if len(table_order) != len(stream_order):
        raise ValueError("both sides need the same number of order columns")
    ties = [f"_o{i}" for i in range(len(table_order))]
    ver = F.struct(F.col(deleted).alias("deleted"), *[F.col(c) for c in payload])
    t = table.select(
        F.col(key).alias("_k"), F.col(time).alias("_t"), F.lit(0).alias("_side"),
        *[F.col(c).cast("long").alias(n) for c, n in zip(table_order, ties)],
        ver.alias("_ver"), F.when(~F.col(deleted), 1).otherwise(0).alias("_set"),
    )
    s = stream.select(
        "*", F.col(key).alias("_k"), F.col(time).alias("_t"), F.lit(1).alias("_side"),
        *[F.col(c).cast("long").alias(n) for c, n in zip(stream_order, ties)],
        F.lit(None).cast(t.schema["_ver"].dataType).alias("_ver"), F.lit(0).alias("_set"),
    )
    both = s.unionByName(t, allowMissingColumns=True)
    scanned = running(
        both,
        keys=["_k"],
        order=[F.col("_t"), F.col("_side"), *[F.col(n) for n in ties]],
        blocks=RangeBlocks() if block_seconds is None else time_blocks("_t", block_seconds),
        specs=[Running("_cur", "last", F.col("_ver")), Running("_sets", "sum", F.col("_set"))],
    )
    out = scanned.where(F.col("_side") == 1)
    current = F.when(~F.col("_cur.deleted"), F.col("_cur"))
    return out.select(
        *stream.columns,
        current.alias("version"),
        (F.coalesce(F.col("_sets"), F.lit(0)) > 0).alias("seen"),
    )


def lookup_join(
    stream: DataFrame,
    table: DataFrame,
    stream_key: Column,
    table_key: str,
    how: str = "inner",
    broadcast: bool = False,
) -> DataFrame:
    """Join each stream row with the table row whose ``table_key`` equals ``stream_key``.

    The table is not broadcast by default: its size grows with the number of keys, so Spark
    chooses from its size estimate, and adaptive execution turns the join into a broadcast at run
    time when the table turns out small, or splits a hot key's partition when it is skewed. Pass
    ``broadcast=True`` only for a table whose size is known to be bounded.
    """
    right = F.broadcast(table) if broadcast else table
    return stream.join(right, stream_key == right[table_key], how)
