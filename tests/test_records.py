"""Record operators on rows built here, including nulls, repeats and hot keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyflow.operators.aggregates import latest_by_key, running_changelog, sum_by_key
from keyflow.operators.records import (
    dedupe_by_identity,
    deliver_by_key,
    distinct_records,
    drop_null_records,
    flat_map_values,
    next_offsets,
    rekey,
)
from keyflow.operators.scans import Running, running


def test_sum_changelog_and_nulls(spark):
    rows = [("a", 1, 0), ("b", 5, 1), ("a", -3, 2), (None, 9, 3), ("a", None, 4)]
    df = spark.createDataFrame(rows, "key string, value long, offset long")
    kept = drop_null_records(df)
    assert sorted((r.key, r.total) for r in sum_by_key(kept, "key", "value").collect()) == [("a", -2), ("b", 5)]
    log = running_changelog(kept, ["key"], [F.col("offset")], [F.floor(F.col("offset") / 2)], F.col("value"))
    assert sorted((r.offset, r.key, r.total) for r in log.collect()) == [(0, "a", 1), (1, "b", 5), (2, "a", -2)]


def test_latest_by_key_deletes(spark):
    rows = [("a", 1, 0, False), ("b", 2, 1, False), ("a", None, 2, True), ("b", 3, 3, False)]
    df = spark.createDataFrame(rows, "k string, v long, o long, deleted boolean")
    out = latest_by_key(df, "k", F.col("o"), ["v"], F.col("deleted"))
    assert [(r.k, r.v) for r in out.collect()] == [("b", 3)]


def test_next_offsets_with_gaps(spark):
    df = spark.createDataFrame([("t", 0, 4), ("t", 0, 7), ("t", 2, 0), ("t", 0, 7)], "topic string, partition int, offset long")
    got = sorted((r.partition, r.next_offset, r.records) for r in next_offsets(distinct_records(df, [])).collect())
    assert got == [(0, 8, 2), (2, 1, 1)]


def test_dedupe_by_identity_not_content(spark):
    df = spark.createDataFrame([("e1", "x"), ("e1", "x"), ("e2", "x")], "id string, payload string")
    assert sorted(r.id for r in dedupe_by_identity(df, ["id"]).collect()) == ["e1", "e2"]


def test_rekey_and_flat_map(spark):
    df = spark.createDataFrame([("k", "a b", 1)], "key string, value string, id long")
    out = flat_map_values(rekey(df, F.col("id").cast("string")), F.split("value", " "), position="pos")
    assert sorted((r.key, r.pos, r.value) for r in out.collect()) == [("1", 0, "a"), ("1", 1, "b")]


def test_sequence_over_hot_key_matches_plain_window(spark):
    from pyspark.sql import Window

    n = 5000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("k"),
        (F.col("id") % 4).cast("int").alias("p"), F.col("id").alias("o"),
    )
    got = running(df, ["k"], [F.col("p"), F.col("o")], [F.col("p"), F.floor(F.col("o") / 97)], [Running("seq", "count")])
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("p", "o")))
    assert got.select("k", "p", "o", "seq").exceptAll(want).count() == 0
    assert got.count() == n


def test_deliver_by_key_reads_in_order_and_splits_a_hot_key(spark):
    df = spark.createDataFrame([("hot" if i % 2 else f"d{i % 5}", i) for i in range(400)], "device string, seq long")
    placed = deliver_by_key(df, "device", ["seq"], partitions=6).withColumn("part", F.spark_partition_id())
    rows = [(r.device, r.seq) for r in placed.collect()]
    assert rows == sorted((r.device, r.seq) for r in df.collect())
    assert placed.where("device = 'hot'").select("part").distinct().count() > 1


def test_range_blocks_over_hot_key_match_plain_window(spark):
    from pyspark.sql import Window
    from keyflow.operators.scans import RangeBlocks

    n = 4000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), (F.col("id") % 5).cast("string"))).alias("k"),
        ((F.col("id") * 7919) % 1000).alias("t"), F.col("id").alias("o"), (F.col("id") % 11).alias("v"),
    )
    got = running(
        df, ["k"], [F.col("t"), F.col("o")], RangeBlocks(partitions=9),
        [Running("seq", "count"), Running("total", "sum", F.col("v")), Running("prev_max", "max", F.col("v"), inclusive=False)],
    )
    w = Window.partitionBy("k").orderBy("t", "o")
    want = df.select(
        "*", F.row_number().over(w).alias("seq"), F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_max"),
    )
    cols = ["k", "t", "o", "v", "seq", "total", "prev_max"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert got.count() == n
