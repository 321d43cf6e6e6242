"""Ordered running aggregates that stay parallel when one key holds much of the data.

A window ``partitionBy(key).orderBy(order)`` puts every row of a key into one task, so a hot key
(one device, one movie, one topic partition) serializes the whole job. :func:`running` splits each
key into blocks that rise with the order: columns such as an offset range, or
:class:`RangeBlocks`, range partitions of (key, order) that stay bounded under any skew:

1. rows are aggregated per (key, block) into a small table of block totals;
2. a window over that small table gives, per block, the carry from all earlier blocks of the key;
3. the carry is joined back on (key, block) and combined with a window over the block only.

Each window task then holds at most one block, whose size is bounded by the block width, and the
block table holds one row per (key, block), far fewer than the rows. The join and the final window
share one hash partitioning on (key, block), so the rows are shuffled once.

Supported aggregates, each over the rows of a key up to and including the current one (or strictly
before it with ``inclusive=False``):

* ``"sum"`` and ``"max"`` of a value column;
* ``"count"`` of rows (a 1-based sequence number when inclusive);
* ``"last"``: the latest non-null value, for as-of lookups;
* ``"next"``: the value of the row after the current one, for intervals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("sum", "max", "count", "last", "next")


class RangeBlocks:
    """Blocks made by range partitioning on (key, order): each holds about ``1/n`` of the rows.

    Range bounds come from a sample of the sort keys, so a key holding a third of the data spans
    about a third of the ``n`` partitions, and every block stays near ``rows / n`` however the
    data is skewed in key or in time. The partition number is the block. The blocked rows are
    checkpointed to the shared checkpoint folder, so both passes of the scan see the same blocks
    and the input is computed once.
    """

    def __init__(self, partitions: int | None = None):
        self.partitions = partitions


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``out`` becomes ``kind`` of ``value`` over earlier rows of the key."""

    out: str
    kind: str
    value: Column | None = None
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")
        if self.kind != "count" and self.value is None:
            raise ValueError(f"{self.kind} needs a value column")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    blocks: Sequence[Column] | RangeBlocks,
    specs: Sequence[Running],
) -> DataFrame:
    """Add the running aggregates ``specs`` to ``df``.

    ``order`` must be a total order of the rows of a key, and ``blocks`` columns whose tuple never
    decreases along it; rows with equal blocks form one task-sized piece.

    ``blocks`` is either a list of block columns (offset ranges, time buckets) or
    :class:`RangeBlocks`, which bounds every block whatever the skew. With block columns the
    input is read twice (block totals, then rows); with :class:`RangeBlocks` it is computed once
    and both passes read the checkpoint.
    """
    keys = list(keys)
    if isinstance(blocks, RangeBlocks):
        df = block_by_range(df, keys, order, "_rblk", blocks.partitions)
        blocks = [F.col("_rblk")]
    block_names = [f"_blk{i}" for i in range(len(blocks))]
    ord_name = "_ord"

    def prepare(frame: DataFrame) -> DataFrame:
        return frame.select(
            "*",
            *[b.alias(n) for b, n in zip(blocks, block_names)],
            F.struct(*order).alias(ord_name),
            *[
                (s.value if s.value is not None else F.lit(1)).alias(f"_val{i}")
                for i, s in enumerate(specs)
            ],
        )

    piece = keys + block_names
    base = prepare(df).repartition(*[F.col(c) for c in piece])

    within = Window.partitionBy(*piece).orderBy(ord_name)
    local = base.select(
        "*",
        *[
            _local(s, F.col(f"_val{i}"), within).alias(f"_loc{i}")
            for i, s in enumerate(specs)
        ],
    )
    # Totals come from every row, so each (key, block) of the rows has its carry.
    totals = base.groupBy(*piece).agg(
        *[_block_total(s, f"_val{i}", ord_name).alias(f"_tot{i}") for i, s in enumerate(specs)]
    )
    across = Window.partitionBy(*keys).orderBy(*block_names)
    carries = totals.select(
        *piece,
        *[_carry(s, F.col(f"_tot{i}"), across).alias(f"_car{i}") for i, s in enumerate(specs)],
    )
    joined = local.join(carries, piece, "left")
    outs = [
        _combine(s, F.col(f"_loc{i}"), F.col(f"_car{i}")).alias(s.out) for i, s in enumerate(specs)
    ]
    helper = block_names + [ord_name, "_rblk"]
    helper += [f"_{p}{i}" for p in ("val", "loc", "car") for i in range(len(specs))]
    return joined.select("*", *outs).drop(*[h for h in helper if h in joined.columns])


def block_by_range(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add the column ``name``: the row's block among range partitions of (key, order).

    Scans that follow each other over the same order can share the blocks: pass ``F.col(name)``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
    pinned = ranged.withColumn(name, F.spark_partition_id())
    if not spark.sparkContext.getCheckpointDir():
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return pinned.checkpoint(eager=True)


def _block_total(s: Running, val: str, ord_name: str) -> Column:
    v = F.col(val)
    if s.kind in ("sum", "count"):
        return F.sum(v)
    if s.kind == "max":
        return F.max(v)
    if s.kind == "next":
        return F.min_by(F.struct(v.alias("v")), F.col(ord_name))
    return F.max_by(v, F.when(v.isNotNull(), F.col(ord_name)))


def _carry(s: Running, tot: Column, across: Window) -> Column:
    """What a block takes over from the blocks before it, or from the one after it."""
    if s.kind == "next":
        return F.lead(tot).over(across)["v"]
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    if s.kind in ("sum", "count"):
        return F.sum(tot).over(earlier)
    if s.kind == "max":
        return F.max(tot).over(earlier)
    return F.last(tot, ignorenulls=True).over(earlier)


def _local(s: Running, v: Column, within: Window) -> Column:
    if s.kind == "next":
        return F.lead(F.struct(v.alias("v"))).over(within)
    frame = within.rowsBetween(Window.unboundedPreceding, Window.currentRow if s.inclusive else -1)
    if s.kind in ("sum", "count"):
        return F.sum(v).over(frame)
    if s.kind == "max":
        return F.max(v).over(frame)
    return F.last(v, ignorenulls=True).over(frame)


def _combine(s: Running, local: Column, carry: Column) -> Column:
    if s.kind in ("sum", "count"):
        total = F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
        if s.kind == "count":
            return total.cast("long")
        return F.when(local.isNotNull() | carry.isNotNull(), total)
    if s.kind == "max":
        return F.greatest(local, carry)
    if s.kind == "next":
        return F.when(local.isNotNull(), local["v"]).otherwise(carry)
    return F.coalesce(local, carry)


def offset_blocks(partition: Column | str, offset: Column | str, width: int) -> list[Column]:
    """Blocks of ``width`` consecutive offsets within a topic partition."""
    p = F.col(partition) if isinstance(partition, str) else partition
    o = F.col(offset) if isinstance(offset, str) else offset
    return [p, F.floor(o / F.lit(width)).cast("long")]


def time_blocks(ts: Column | str, seconds: int) -> list[Column]:
    """Blocks of ``seconds`` of event time."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return [F.floor(F.unix_micros(t) / F.lit(seconds * 1_000_000)).cast("long")]
