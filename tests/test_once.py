"""Jobs that process each record once: copies in later batches, retried batches and restarts."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.functions.codecs import be_long
from keyflow.plans import movies, sensors, words
from keyflow.sources.tables import ENVELOPE_SCHEMA, read_stream_folder, table_path
from keyflow.streaming import delivery, jobs, offsets, publishing
from conftest import assert_same, canon, duck, spark_rows


@pytest.fixture()
def run(spark):
    return delivery.run_folder(spark, "test")


class Landing:
    """A folder in which a table's rows arrive turn by turn."""

    def __init__(self, spark, base: str, names: list[str], order: str, turns: int, again: int = 0):
        tables = [pq.read_table(table_path(base, n)) for n in names]
        table = pa.concat_tables(tables).sort_by([(order, "ascending")])
        cuts = [table.num_rows * i // turns for i in range(turns + 1)]
        # Each turn after the first also brings copies of rows that came before.
        self.turns = [pa.concat_tables([table.slice(max(0, a - again), min(a, again)), table.slice(a, b - a)]) for a, b in zip(cuts, cuts[1:])]
        self.spark, self.folder, self.arrived = spark, tempfile.mkdtemp(prefix="landing-", dir="/tmp"), 0

    def next_turn(self):
        pq.write_table(self.turns[self.arrived], os.path.join(self.folder, f"{self.arrived}.parquet"))
        self.arrived += 1

    def stream(self):
        return read_stream_folder(self.spark, self.folder, ENVELOPE_SCHEMA, max_files=1)


def _forget_last_batch(checkpoint: str) -> None:
    """As after a crash: the last batch's output is there, but the query doesn't know that it finished."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_ranges_match_a_plain_set(spark):
    """Random batches with gaps, copies and any order, against sets of offsets."""
    rng = random.Random(1)
    ranges, seen, repeats = spark.createDataFrame([], offsets.RANGES), {}, {}
    for _ in range(6):
        rows = [("t", rng.randint(0, 1), rng.randint(0, 80)) for _ in range(40)] + [("u", 0, rng.randint(10**12, 10**12 + 9))]
        marked = offsets.mark_repeats(spark.createDataFrame(rows, "topic string, partition int, offset long"), ranges, block=16).checkpoint()
        fresh = [tuple(r) for r in offsets.new_records(marked).collect()]
        assert sorted(fresh) == sorted({r for r in rows if r not in seen})
        for r in rows:
            repeats[r] = repeats.get(r, -1) + 1
            seen[r] = True
        ranges = spark.createDataFrame(offsets.extend(ranges, marked).collect(), offsets.RANGES)
        got, covered = ranges.collect(), []
        for r in got:
            inside = [(r.topic, r.partition, o) for o in range(r.first_offset, r.last_offset + 1)]
            covered += inside
            assert r.repeats == sum(repeats[x] for x in inside)
            assert not {(r.topic, r.partition, r.first_offset - 1), (r.topic, r.partition, r.last_offset + 1)} & seen.keys()
        assert sorted(covered) == sorted(seen)


def test_a_batch_reads_its_source_once(spark, run):
    """Also if it holds copies of rows from earlier batches, and rows without offset or partition."""
    row = lambda offset, partition=0: (None, b"v", "t", partition, offset, None)
    turns = [[row(o) for o in (0, 1, 1, 2)], [row(o) for o in (3, 4, 7)], [row(1), row(4), row(5), row(6), row(6), row(None), row(8, None)]]
    folder, rows_read = tempfile.mkdtemp(prefix="landing-", dir="/tmp"), spark.sparkContext.accumulator(0)

    def tell(batches):
        for b in batches:
            rows_read.add(b.num_rows)
            yield b

    for rows in turns:
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        stream = read_stream_folder(spark, folder, ENVELOPE_SCHEMA).mapInArrow(tell, ENVELOPE_SCHEMA)
        jobs.start_record_archive(stream, f"{run}/out", f"{run}/ck").awaitTermination()
    assert rows_read.value == sum(map(len, turns))
    got = delivery.read_batches(spark, f"{run}/out", "records", ENVELOPE_SCHEMA).select("partition", "offset")
    assert spark_rows(got) == canon([*((0, o) for o in range(8)), (0, None), (None, 8)])
    ranges = offsets.ranges_read(spark, f"{run}/out").where("partition = 0 and first_offset is not null")
    assert spark_rows(ranges) == [("t", 0, 0, 7, 4)]


def test_ranges_of_all_topics_match_sql(spark, data_dir, run):
    names = ["readings", "line_log", "movie_log", "rating_log"]
    landing = Landing(spark, data_dir, names, "value", turns=3)  # in an order that offsets don't follow
    for _ in range(3):
        landing.next_turn()
        jobs.start_record_archive(landing.stream(), f"{run}/out", f"{run}/ck").awaitTermination()
    assert_same(offsets.ranges_read(spark, f"{run}/out"), duck(data_dir), offsets.OFFSET_RANGES_SQL)
    assert offsets.ranges_read(spark, f"{run}/out").count() < delivery.read_batches(spark, f"{run}/out", "records", ENVELOPE_SCHEMA).count() / 20


def test_devices_keep_their_consumer_and_numbers(spark, data_dir, run):
    landing = Landing(spark, data_dir, ["readings"], "offset", turns=3, again=500)
    out, ck = f"{run}/out", f"{run}/ck"
    for turn in range(3):
        landing.next_turn()
        for consumer in range(3) if turn else (1,):  # the others start late
            jobs.start_device_consumer(landing.stream(), consumer, 3, out, ck).awaitTermination()
    _forget_last_batch(f"{ck}/0")
    jobs.start_device_consumer(landing.stream(), 0, 3, out, ck).awaitTermination()
    handed = [jobs.deliveries(spark, c, out) for c in range(3)]
    got = handed[0].union(handed[1]).union(handed[2])
    assert spark_rows(got.drop("consumer", "batch_id")) == spark_rows(sensors.device_ordered_readings(spark, data_dir))
    assert got.groupBy("device").agg(F.countDistinct("consumer").alias("n")).where("n > 1").count() == 0
    assert jobs.deliveries(spark, 1, out, after_batch=1).select("batch_id").distinct().count() == 1


def test_published_totals_survive_copies_and_restarts(spark, data_dir, run, monkeypatch):
    monkeypatch.setattr(delivery, "WHOLE_EVERY", 2)
    jobs_of = {
        "line_log": (jobs.start_word_count, publishing.COUNTS_TOPIC, words.running_word_count(spark, data_dir)),
        "readings": (jobs.start_sensor_totals, publishing.TOTALS_TOPIC, sensors.sensor_running_sum(spark, data_dir)),
    }
    for name, (start, topic, want) in jobs_of.items():
        landing, out, ck = Landing(spark, data_dir, [name], "value", turns=4, again=300), f"{run}/{name}", f"{run}/ck-{name}"
        for _ in range(4):
            landing.next_turn()
            start(landing.stream(), out, ck, topic=topic).awaitTermination()
        _forget_last_batch(ck)
        start(landing.stream(), out, ck, topic=topic).awaitTermination()
        records = publishing.published(spark, out)
        assert records.count() == records.select("id").distinct().count()
        last = publishing.last_values(records)
        assert {r.topic for r in last.select("topic").distinct().collect()} == {topic}
        assert spark_rows(last.select(F.col("key").cast("string"), be_long("value"))) == spark_rows(want)


@pytest.mark.parametrize("start, adds_up", [(jobs.start_word_count, "word_count"), (jobs.start_sensor_totals, "device_sums")])
def test_a_batch_is_added_up_once(spark, run, monkeypatch, start, adds_up):
    """Its sums are kept for the table and the published records; rows without key or value count for neither."""
    where, added = words if adds_up == "word_count" else jobs, spark.sparkContext.accumulator(0)
    sums = getattr(where, adds_up)

    def tell(batches):
        for b in batches:
            added.add(b.num_rows)
            yield b

    monkeypatch.setattr(where, adds_up, lambda records: (found := sums(records)).mapInArrow(tell, found.schema))
    value = (1).to_bytes(8, "big") if adds_up == "device_sums" else b"one one"
    rows = [(key, v, words.PLAIN_TOPIC, 0, o, None) for o, (key, v) in enumerate([(b"k", value), (b"k", value), (b"k", None), (None, None)])]
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.mode("append").parquet(folder)
    start(read_stream_folder(spark, folder, ENVELOPE_SCHEMA), f"{run}/out", f"{run}/ck", topic="totals").awaitTermination()
    assert added.value == 1
    got = publishing.published(spark, f"{run}/out").select(F.col("key").cast("string"), be_long("value"))
    assert spark_rows(got) == [("one", 4) if adds_up == "word_count" else ("k", 2)]


def test_every_rated_movie_is_published_once(spark, data_dir, run):
    cuts = [pq.read_table(table_path(data_dir, n)).sort_by([("timestamp", "ascending")]) for n in ("movie_log", "rating_log")]
    middle = cuts[1]["timestamp"][cuts[1].num_rows // 2].as_py()
    folders = [tempfile.mkdtemp(prefix="rated-", dir="/tmp") for _ in cuts]
    for turn in range(2):
        for folder, table in zip(folders, cuts):
            early = [t < middle for t in table["timestamp"].to_pylist()]
            pq.write_table(table.filter(pa.array([e != bool(turn) for e in early])), f"{folder}/{turn}.parquet")
        streams = [read_stream_folder(spark, f, ENVELOPE_SCHEMA) for f in folders]
        jobs.start_versioned_join(*streams, f"{run}/out", f"{run}/ck", topic=publishing.RATED_TOPIC).awaitTermination()
    records = publishing.published(spark, f"{run}/out")
    want = movies.encode_rated_movies(spark, data_dir)
    assert spark_rows(records.select("key", "value")) == spark_rows(want.select("key", "value"))
    order = F.struct("timestamp", "partition", "offset")
    times = movies.rating_records(spark, data_dir).select("partition", "offset", "timestamp")
    last = want.join(times, ["partition", "offset"]).groupBy("key").agg(F.max_by("value", order).alias("value"))
    assert spark_rows(publishing.last_values(records).select("key", "value")) == spark_rows(last)
