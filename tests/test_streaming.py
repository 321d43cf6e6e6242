"""Streaming jobs: agreement with batch under any cut into micro-batches, and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.plans import changes, files, movies, sensors, words
from keyflow.sources.tables import ENVELOPE_SCHEMA, SCHEMAS, read_stream_folder, table_path
from keyflow.streaming import delivery, jobs
from conftest import spark_rows


def _stage(base: str, name: str, pieces: int, order: str | None = None) -> tuple[str, list[str]]:
    """Cut a table into ``pieces`` files in a new folder; returns the folder and the file names."""
    table = pq.read_table(table_path(base, name))
    if order:
        table = table.sort_by([(order, "ascending")])
    folder = tempfile.mkdtemp(prefix=f"stage-{name}-", dir="/tmp")
    step = -(-table.num_rows // pieces)
    names = []
    for i in range(pieces):
        part = table.slice(i * step, step)
        fname = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, fname)
        names.append(fname)
    return folder, names


def _arrive(names: list[str], landing: str, upto: int) -> None:
    """Move the first ``upto`` staged files into the landing folder (files arrive whole)."""
    for f in names[:upto]:
        target = os.path.join(landing, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


@pytest.fixture()
def run(spark):
    return delivery.run_folder(spark, "test")


def test_word_count_equals_batch_across_batches_and_restart(spark, data_dir, run):
    _, names = _stage(data_dir, "line_log", 5)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out, ck = f"{run}/out", f"{run}/ck"
    for upto in (2, 5):
        _arrive(names, landing, upto)
        src = read_stream_folder(spark, landing, ENVELOPE_SCHEMA, max_files=1)
        jobs.start_word_count(src, out, ck).awaitTermination()
    got = jobs.word_count_result(spark, out)
    assert spark_rows(got) == spark_rows(words.running_word_count(spark, data_dir))
    assert delivery.committed(spark, out).count() == 5


def test_sensor_totals_equal_batch(spark, data_dir, run):
    folder, _ = _stage(data_dir, "readings", 4)
    src = read_stream_folder(spark, folder, ENVELOPE_SCHEMA, max_files=1)
    jobs.start_sensor_totals(src, f"{run}/out", f"{run}/ck").awaitTermination()
    got = jobs.sensor_totals_result(spark, f"{run}/out")
    assert spark_rows(got) == spark_rows(sensors.sensor_running_sum(spark, data_dir))


@pytest.mark.parametrize("order", [None, "offset"])
def test_windowed_sum_within_bounds(spark, data_dir, run, order):
    """All that the batch rule keeps counts; of what it drops, some may. In offset order both agree."""
    folder, _ = _stage(data_dir, "readings", 4, order)
    src = read_stream_folder(spark, folder, ENVELOPE_SCHEMA, max_files=1)
    jobs.start_windowed_sum(src, f"{run}/out", f"{run}/ck").awaitTermination()
    got = {(r.device, r.window_start): (r.total, r.n) for r in jobs.windowed_sum_result(spark, f"{run}/out").collect()}
    late, value = F.col("late"), F.col("value")
    bounds = sensors.windowed_readings(spark, data_dir).groupBy("device", "window_start").agg(
        F.count_if(~late).alias("strict_n"), F.count("*").alias("full_n"),
        F.sum(F.when(late, 0).otherwise(value).cast("decimal(38,0)")).alias("total"),
        F.sum(F.when(late & (value < 0), value).otherwise(0).cast("decimal(38,0)")).alias("low"),
        F.sum(F.when(late & (value > 0), value).otherwise(0).cast("decimal(38,0)")).alias("high"),
    ).collect()
    assert got.keys() <= {(r.device, r.window_start) for r in bounds}
    for r in bounds:
        total, n = got.get((r.device, r.window_start), (0, 0))
        assert r.strict_n <= n <= (r.strict_n if order else r.full_n)
        assert r.low <= total - r.total <= r.high


def test_change_current_ignores_order_and_restarts(spark, data_dir, run):
    folder, names = _stage(data_dir, "change_events", 4)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for upto in (1, 3, 4):
        _arrive(names[::-1], landing, upto)
        src = read_stream_folder(spark, landing, SCHEMAS["change_events"], max_files=1)
        jobs.start_change_current(src, f"{run}/out", f"{run}/ck").awaitTermination()
    got = jobs.change_current_result(spark, f"{run}/out")
    assert spark_rows(got) == spark_rows(changes.change_feed_current_movies(spark, data_dir))


def test_text_file_stream_equals_batch(spark, sf001, run):
    folder, _ = _stage(sf001, "text_files", 3)
    src = read_stream_folder(spark, folder, SCHEMAS["text_files"], max_files=1)
    jobs.start_text_file_ingest(src, f"{run}/out", f"{run}/ck").awaitTermination()
    jobs.start_text_file_ingest(read_stream_folder(spark, folder, SCHEMAS["text_files"]), f"{run}/out", f"{run}/ck").awaitTermination()
    want = files.text_file_ingest(spark, sf001).select("path", "line_no", "line")
    assert spark_rows(spark.read.parquet(f"{run}/out")) == spark_rows(want)


def test_archive_exactly_once_after_failed_batch(spark, sf001, run):
    """A batch whose output was written but never committed is redone, not doubled."""
    folder, _ = _stage(sf001, "readings", 3)
    out, ck = f"{run}/out", f"{run}/ck"
    src = read_stream_folder(spark, folder, ENVELOPE_SCHEMA, max_files=1)
    jobs.start_sensor_archive(src, out, ck, trigger={"availableNow": True}).awaitTermination()
    # Simulate a crash after the sink wrote batch 2 but before the query committed it: drop
    # the commit marker of the last batch so a restart must run that batch again.
    last = sorted(os.listdir(os.path.join(ck, "commits")), key=lambda n: int(n) if n.isdigit() else -1)[-1]
    os.remove(os.path.join(ck, "commits", last))
    crc = os.path.join(ck, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    jobs.start_sensor_archive(read_stream_folder(spark, folder, ENVELOPE_SCHEMA, max_files=1), out, ck).awaitTermination()
    got = jobs.archive_result(spark, out)
    want = sensors.decode_sensor_records(spark, sf001).drop("valid")
    assert got.count() == want.count()
    assert spark_rows(got) == spark_rows(want)


def test_readers_resume_independently(spark, sf001, run):
    _, names = _stage(sf001, "readings", 4)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out, ck = f"{run}/out", f"{run}/ck"
    _arrive(names, landing, 2)
    jobs.start_reader(read_stream_folder(spark, landing, ENVELOPE_SCHEMA), "alerts", out, ck).awaitTermination()
    _arrive(names, landing, 4)
    for name in ("alerts", "archive"):
        jobs.start_reader(read_stream_folder(spark, landing, ENVELOPE_SCHEMA), name, out, ck).awaitTermination()
    want = sensors.read_records_from_position(spark, sf001).select("partition", "offset")
    for name in ("alerts", "archive"):
        got = jobs.reader_result(spark, name, out).select("partition", "offset")
        assert got.count() == want.count()
        assert spark_rows(got) == spark_rows(want)


def test_tx_batches_commit_counts_with_offsets(spark, sf001, run):
    folder, _ = _stage(sf001, "line_log", 3)
    out, ck = f"{run}/out", f"{run}/ck"
    jobs.start_tx_word_count(read_stream_folder(spark, folder, ENVELOPE_SCHEMA, max_files=1), out, ck).awaitTermination()
    counts = delivery.read_batches(spark, out, "counts", "word string, n long")
    total = counts.groupBy("word").agg(F.sum("n").alias("n"))
    want = words.tx_word_count(spark, sf001).groupBy("word").agg(F.sum("n").alias("n"))
    assert spark_rows(total) == spark_rows(want)
    offs = delivery.read_batches(spark, out, "offsets", "topic string, partition int, next_offset long")
    last = offs.groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
    want_last = words.tx_committed_offsets(spark, sf001).groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
    assert spark_rows(last) == spark_rows(want_last)


def test_stream_versioned_join_in_time_order_equals_batch(spark, sf001, run):
    mfolder, _ = _stage(sf001, "movie_log", 1)
    rfolder, _ = _stage(sf001, "rating_log", 1)
    jobs.start_versioned_join(
        read_stream_folder(spark, mfolder, ENVELOPE_SCHEMA), read_stream_folder(spark, rfolder, ENVELOPE_SCHEMA),
        f"{run}/out", f"{run}/ck",
    ).awaitTermination()
    assert spark_rows(jobs.joined_result(spark, f"{run}/out")) == spark_rows(movies.rated_movies_versioned_join(spark, sf001))


def _join_in_turns(spark, run: str, turns: list[tuple[pa.Table, pa.Table]]):
    """Run the versioned join once per turn, restarted each time, on the (movies, ratings) added in it."""
    folders = [tempfile.mkdtemp(prefix="turns-", dir="/tmp") for _ in range(2)]
    for i, tables in enumerate(turns):
        for folder, table in zip(folders, tables):
            pq.write_table(table, os.path.join(folder, f"{i}.parquet"))
        jobs.start_versioned_join(
            *[read_stream_folder(spark, f, ENVELOPE_SCHEMA) for f in folders], f"{run}/out", f"{run}/ck"
        ).awaitTermination()
    return jobs.joined_result(spark, f"{run}/out")


def test_stream_versioned_join_restarted_in_time_order_equals_batch(spark, sf001, run):
    logs = [pq.read_table(table_path(sf001, name)) for name in ("movie_log", "rating_log")]
    times = pc.drop_null(logs[1]["timestamp"])
    cut = times.take(pc.sort_indices(times))[len(times) // 2]
    turns = [tuple(t.filter(keep(t["timestamp"], cut)) for t in logs) for keep in (pc.less, pc.greater_equal)]
    assert spark_rows(_join_in_turns(spark, run, turns)) == spark_rows(movies.rated_movies_versioned_join(spark, sf001))


def test_late_older_movie_never_replaces_a_newer_one(spark, sf001, run):
    schema = pq.read_schema(table_path(sf001, "movie_log"))

    def log(topic, *rows):  # records made up for the test: (offset, second, payload)
        made = [
            {"topic": topic, "partition": 0, "offset": o, "timestamp": dt.datetime(2024, 1, 1, 0, 0, s), "key": b"1", "value": v}
            for o, s, v in rows
        ]
        return pa.Table.from_pylist(made, schema=schema)

    got = _join_in_turns(spark, run, [
        (log("movies", (0, 30, b'{"id":"1","title":"new"}')), log("ratings")),
        (log("movies", (1, 10, b'{"id":"1","title":"old"}')), log("ratings", (0, 20, b'{"id":"1","rating":4}'), (1, 50, b'{"id":"1","rating":5}'))),
        (log("movies", (2, 55, None)), log("ratings", (2, 52, b'{"id":"1","rating":6}'), (3, 58, b'{"id":"1","rating":7}'))),
    ])
    assert sorted((r.offset, r.title, r.ratedMovie) for r in got.collect()) == [(0, "new", 4), (1, "new", 5), (2, "new", 6)]


def test_snapshot_failed_publish_keeps_previous(spark, sf001, run):
    first = spark.createDataFrame([("a", 1)], "word string, n long")
    delivery.publish_snapshot(first, run)

    class Boom(Exception):
        pass

    bad = spark.createDataFrame([("b", 2)], "word string, n long").select(
        "word", F.when(F.lit(True), F.raise_error(F.lit("made-up failure for the test"))).cast("long").alias("n")
    )
    with pytest.raises(Exception):
        delivery.publish_snapshot(bad, run)
    assert [tuple(r) for r in delivery.read_snapshot(spark, run).collect()] == [("a", 1)]


def test_change_feed_ingest_stream_equals_batch(spark, sf001, run):
    folder, _ = _stage(sf001, "change_events", 4)
    out, ck = f"{run}/out", f"{run}/ck"
    src = read_stream_folder(spark, folder, SCHEMAS["change_events"], max_files=1)
    jobs.start_change_feed_ingest(src, out, ck).awaitTermination()
    got = delivery.read_batches(spark, out, "events", "topic string").drop("batch_id")
    want = changes.change_feed_ingest(spark, sf001)
    assert spark_rows(got) == spark_rows(want)
    jobs.start_change_quarantine(
        read_stream_folder(spark, folder, SCHEMAS["change_events"], max_files=1), f"{run}/bad", f"{run}/ck-bad"
    ).awaitTermination()
    assert spark_rows(spark.read.parquet(f"{run}/bad")) == spark_rows(changes.change_quarantine(spark, sf001))


def test_text_folder_reader_reads_each_file_whole(spark, run):
    folder = tempfile.mkdtemp(prefix="texts-", dir="/tmp")
    for name, body in {"a.txt": "x\ny\n", "b.txt": "z"}.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    jobs.start_text_file_ingest(jobs.read_text_folder(spark, folder), f"{run}/out", f"{run}/ck").awaitTermination()
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in spark.read.parquet(f"{run}/out").collect())
    assert got == [("a.txt", 1, "x"), ("a.txt", 2, "y"), ("b.txt", 1, "z")]


def test_session_settings_run_a_stateful_query(spark, sf001, run):
    from keyflow.session import settings

    conf = settings(8)
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, conf[key])
    try:
        folder, _ = _stage(sf001, "readings", 2)
        src = read_stream_folder(spark, folder, ENVELOPE_SCHEMA, max_files=1)
        jobs.start_sensor_totals(src, f"{run}/out", f"{run}/ck").awaitTermination()
        got = jobs.sensor_totals_result(spark, f"{run}/out")
        assert spark_rows(got) == spark_rows(sensors.sensor_running_sum(spark, sf001))
    finally:
        spark.conf.set(key, before)


def test_stream_latest_join_in_one_batch_equals_batch_lookup(spark, sf001, run):
    """With every rating and movie in one batch, movies meet the ratings in force when they arrive;
    movies arriving after the last rating of their id meet the final table, as the batch join does."""
    mfolder, _ = _stage(sf001, "movie_log", 1)
    rfolder, _ = _stage(sf001, "rating_log", 1)
    jobs.start_latest_join(
        read_stream_folder(spark, mfolder, ENVELOPE_SCHEMA), read_stream_folder(spark, rfolder, ENVELOPE_SCHEMA),
        f"{run}/out", f"{run}/ck",
    ).awaitTermination()
    got = jobs.joined_result(spark, f"{run}/out")
    batch = movies.rated_movies_latest_join(spark, sf001)
    ratings = movies.rating_records(spark, sf001).where(F.col("key").isNotNull() & (F.col("valid") | F.col("value").isNull()))
    last_rating = ratings.groupBy(F.make_valid_utf8(F.col("key").cast("string")).alias("id")).agg(F.max("timestamp").alias("last"))
    mv = movies.movie_records(spark, sf001).select("partition", "offset", F.col("timestamp").alias("mts"), "id")
    settled_rows = mv.join(last_rating, "id").where(F.col("mts") > F.col("last")).select("partition", "offset")
    a = got.join(settled_rows, ["partition", "offset"], "left_semi")
    b = batch.join(settled_rows, ["partition", "offset"], "left_semi")
    assert spark_rows(a) == spark_rows(b)
