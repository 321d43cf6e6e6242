"""Process every record once, remembering what was read as ranges of offsets.

A record is identified by (topic, partition, offset), and a copy of it may arrive in any later
micro-batch. Instead of one row of state per record, a job keeps the unbroken ranges of offsets that
it has read from each topic partition: one row for a partition without gaps, however long the topic.
The ranges are committed together with the output of the batch that extended them, so a batch that
is retried, or the first one after a restart, starts from what the committed output covers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.streaming import delivery

DEFAULT_TRIGGER = {"availableNow": True}
#: One row per unbroken range read, and how many rows in it came again.
RANGES = "topic string, partition int, first_offset long, last_offset long, repeats long"
#: Offsets of one topic partition that a task compares with the ranges at once.
BLOCK = 1 << 12
PARTITION = ["topic", "partition"]


def ranges_met(ranges: DataFrame, rows: DataFrame) -> DataFrame:
    """The parts of ``ranges`` that lie among the offsets of ``rows``, by ``_block``."""
    touched = rows.groupBy(*PARTITION, "_block").agg(F.min("offset").alias("_from"), F.max("offset").alias("_to"))
    return ranges.join(touched, PARTITION).where("first_offset <= _to and last_offset >= _from").select(
        *PARTITION, F.greatest("first_offset", "_from").alias("offset"), "_block", F.col("last_offset").alias("_last")
    )


def mark_repeats(batch: DataFrame, ranges: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """``batch`` with ``_repeat``: whether a row's record is in ``ranges`` or came before in the batch.

    Records and ranges are laid out in blocks of offsets, and one ordered pass over a block finds for
    each record the range that reaches furthest, so a busy partition is spread over tasks. With
    ``ranges``, ``batch`` is read twice.
    """
    number = F.floor(F.col("offset") / block).cast("long")
    rows = batch.select("*", number.alias("_block"), F.lit(None).cast("long").alias("_last"))
    scan = Window.partitionBy(*PARTITION, "_block").orderBy("offset", F.col("_last").isNull())
    so_far, before = scan.rowsBetween(Window.unboundedPreceding, 0), scan.rowsBetween(Window.unboundedPreceding, -1)
    is_row = F.col("_last").isNull()
    laid_out = rows if ranges is None else rows.unionByName(ranges_met(ranges, rows), allowMissingColumns=True)
    scanned = laid_out.select(
        "*", F.max("_last").over(so_far).alias("_reached"), F.max(F.when(is_row, F.col("offset"))).over(before).alias("_before"),
    )
    known = F.coalesce(F.col("_reached") >= F.col("offset"), F.lit(False))
    marked = scanned.select("*", known.alias("_known"), (known | F.coalesce(F.col("_before") == F.col("offset"), F.lit(False))).alias("_repeat"))
    # Consecutive offsets share their distance from the number of new records so far.
    distance = F.col("offset") - F.sum(F.when(is_row & ~F.col("_repeat"), 1).otherwise(0)).over(so_far)
    piece = F.when(F.col("_known"), F.col("_reached")).otherwise(distance)
    return marked.select("*", piece.alias("_piece")).where(is_row).drop("_last", "_reached", "_before")


def new_records(marked: DataFrame) -> DataFrame:
    """One row per record that was not read before."""
    return marked.where(~F.col("_repeat")).drop("_block", "_known", "_repeat", "_piece")


def extend(ranges: DataFrame, marked: DataFrame) -> DataFrame:
    """``ranges`` with the offsets of a marked batch; ranges that meet become one."""
    pieces = marked.groupBy(*PARTITION, "_block", "_known", "_piece").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count_if("_repeat").alias("repeats")
    )
    every = ranges.select(*PARTITION, "first_offset", "last_offset", "repeats").unionByName(pieces.drop("_block", "_known", "_piece"))
    order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = every.withColumn("_starts", F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int"))
    joined = starts.withColumn("_range", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy(*PARTITION, "_range").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("repeats").alias("repeats")
    ).drop("_range")


def start_once(
    records: DataFrame, out: str, checkpoint: str, trigger: dict | None,
    work: Callable[[DataFrame, int], dict[str, DataFrame]], prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Run ``work`` on the new records of every micro-batch, and commit its parts with the ranges read.

    ``prepare`` decodes the new records or adds them up; what it returns is kept for all parts of the
    batch. The source is read once: only a batch that reaches back into ranges read before is compared
    with them.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if delivery.is_committed(spark, out, batch_id):
            return
        ranges = delivery.read_previous(spark, out, "ranges", RANGES, batch_id)
        read = marked = mark_repeats(batch).persist()
        if batch_id and not ranges_met(ranges, read).isEmpty():
            marked = mark_repeats(read.select(*batch.columns), ranges).persist()
        fresh = new_records(marked)
        ready = prepare(fresh).persist() if prepare else fresh
        delivery.write_batch({**work(ready, batch_id), "ranges": extend(ranges, marked)}, out, batch_id)
        ready.unpersist()
        marked.unpersist()
        read.unpersist()

    return records.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def ranges_read(spark: SparkSession, out: str) -> DataFrame:
    """The ranges that the committed batches of ``out`` have read."""
    last = delivery.last_committed(spark, out)
    return delivery.read_previous(spark, out, "ranges", RANGES, 0 if last is None else last + 1)


# Cross-check SQL (DuckDB) for the ranges that reading all four topics gives.
OFFSET_RANGES_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, sum(n - 1)::BIGINT AS repeats
FROM (SELECT topic, partition, "offset", count(*) AS n,
             "offset" - row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") AS piece
      FROM (SELECT topic, partition, "offset" FROM readings UNION ALL SELECT topic, partition, "offset" FROM line_log
            UNION ALL SELECT topic, partition, "offset" FROM movie_log UNION ALL SELECT topic, partition, "offset" FROM rating_log)
      GROUP BY topic, partition, "offset")
GROUP BY topic, partition, piece
"""
