"""The join of late ratings: equal to the batch join over welcome records, in any micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import assert_same, duck
from keyflow.sources.tables import ENVELOPE_SCHEMA, read_stream_folder, table_path
from keyflow.streaming import delivery, late_ratings


def _run_in_turns(spark, turns: list[tuple[pa.Table, pa.Table]]) -> str:
    """Run the job once per turn, restarted each time, on the (movies, ratings) added in it."""
    run = delivery.run_folder(spark, "test")
    folders = [tempfile.mkdtemp(prefix="turns-", dir="/tmp") for _ in range(2)]
    for i, tables in enumerate(turns):
        for folder, table in zip(folders, tables):
            pq.write_table(table, os.path.join(folder, f"{i}.parquet"))
        streams = [read_stream_folder(spark, f, ENVELOPE_SCHEMA) for f in folders]
        late_ratings.start_late_rating_join(*streams, f"{run}/out", f"{run}/ck").awaitTermination()
    return f"{run}/out"


def test_registered_tables(spark, data_dir):
    assert_same(late_ratings.stream_late_rating_join(spark, data_dir), duck(data_dir), late_ratings.LATE_RATING_JOIN_SQL)


def test_partitions_that_run_ahead(spark, sf001, monkeypatch):
    """Each turn brings the next offsets of some partitions only; one turn repeats records."""
    monkeypatch.setattr(delivery, "WHOLE_EVERY", 2)
    rng = random.Random(5)
    logs = [pq.read_table(table_path(sf001, name)).sort_by([("offset", "ascending")]) for name in ("movie_log", "rating_log")]
    parts = [[log.filter(pa.compute.equal(log["partition"], p)) for p in range(3)] for log in logs]
    at = [[0, 0, 0], [0, 0, 0]]
    turns = []
    for turn in range(5):
        sides = []
        for side in (0, 1):
            pieces = []
            for p, part in enumerate(parts[side]):
                end = len(part) if turn == 4 else min(len(part), at[side][p] + rng.choice([0, len(part) // 3, len(part) // 2]))
                pieces.append(part.slice(max(0, at[side][p] - (20 if turn == 3 else 0)), end - at[side][p] + (20 if turn == 3 else 0)))
                at[side][p] = end
            sides.append(pa.concat_tables(pieces))
        turns.append(tuple(sides))
    out = _run_in_turns(spark, turns)
    assert_same(late_ratings.late_rating_result(spark, out), duck(sf001), late_ratings.LATE_RATING_JOIN_SQL)
    assert delivery.read_batches(spark, out, "joined", late_ratings.RATINGS).count() > 0


def test_replaced_version_waits_for_late_ratings(spark, sf001):
    schema = pq.read_schema(table_path(sf001, "movie_log"))

    def log(topic, *rows):  # records made up for the test: (offset, minute, payload)
        return pa.Table.from_pylist([
            {"topic": topic, "partition": 0, "offset": o, "timestamp": dt.datetime(2024, 1, 1, 0, m), "key": b"1", "value": v} for o, m, v in rows
        ], schema=schema)

    out = _run_in_turns(spark, [
        (log("movies"), log("ratings", (0, 5, b'{"id":"1","rating":1}'))),
        (log("movies", (0, 1, b'{"id":"1","title":"old"}'), (1, 10, b'{"id":"1","title":"new"}'), (2, 12, None)), log("ratings", (1, 14, b'{"id":"1","rating":2}'))),
        (log("movies"), log("ratings", (2, 9, b'{"id":"1","rating":3}'), (3, 4, b'{"id":"1","rating":4}'), (4, 11, b'{"id":"1","rating":5}'))),
    ])
    got = sorted((r.offset, r.title, r.ratedMovie) for r in late_ratings.late_rating_result(spark, out).collect())
    assert got == [(0, "old", 1), (2, "old", 3), (4, "new", 5)]
    assert [(r.topic, r.offset) for r in late_ratings.too_late(spark, out).collect()] == [("ratings", 3)]


def test_records_meet_the_times_reached_where_they_are(spark, monkeypatch):
    """A busy partition isn't gathered in one task; records without topic or partition are kept."""
    minute = lambda m: dt.datetime(2024, 1, 1, 0, m, tzinfo=dt.timezone.utc)
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC"))])
    log = lambda *rows: pa.table([list(column) for column in zip(*rows)], schema=schema)
    # Records made up for the test.
    movie_log = log((b"1", b'{"id": "1", "title": "A", "releaseYear": "1999"}', "movies", 0, 0, minute(0)))
    places = [("ratings", 0, 0), ("ratings", None, 1), (None, 0, 2)]
    rating_log = log(*[(b"1", b'{"id": "1", "rating": 5}', *place, minute(1)) for place in places])
    plans, write = {}, delivery.write_batch

    def tell(parts, out, batch_id):
        plans.update({name: df._jdf.queryExecution().executedPlan().toString() for name, df in parts.items()})
        write(parts, out, batch_id)

    monkeypatch.setattr(delivery, "write_batch", tell)
    out = _run_in_turns(spark, [(movie_log, rating_log)])
    above_kept_rows = plans["late"].split("InMemoryRelation")[0]
    assert "BroadcastHashJoin" in above_kept_rows and "Exchange hashpartitioning" not in above_kept_rows
    got = late_ratings.late_rating_result(spark, out).select("partition", "offset", "title").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [(0, 0, "A"), (None, 1, "A"), (0, 2, "A")]
