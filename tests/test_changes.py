"""Change-event jobs against their cross-check SQL, plus rules shown on events built here."""

from __future__ import annotations

import json

import pytest

from keyflow.operators.changes import current_state, flatten_changes
from keyflow.plans import changes
from conftest import assert_same, duck

CASES = [
    (changes.flatten_change_events, changes.FLATTEN_CHANGE_EVENTS_SQL),
    (changes.dedupe_change_redeliveries, changes.DEDUPE_CHANGE_REDELIVERIES_SQL),
    (changes.change_feed_current_movies, changes.CHANGE_FEED_CURRENT_MOVIES_SQL),
    (changes.change_feed_ingest, changes.CHANGE_FEED_INGEST_SQL),
    (changes.change_destinations, changes.CHANGE_DESTINATIONS_SQL),
    (changes.change_update_lookup, changes.CHANGE_UPDATE_LOOKUP_SQL),
    (changes.change_document_validation, changes.CHANGE_DOCUMENT_VALIDATION_SQL),
    (changes.cdc_rated_movies, changes.CDC_RATED_MOVIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _event(token, op, t, i, doc, full=None, db="test", coll="movies"):
    e = {"_id": {"_data": token}, "operationType": op, "clusterTime": {"$timestamp": {"t": t, "i": i}},
         "ns": {"db": db, "coll": coll}, "documentKey": {"_id": {"$oid": doc}}}
    if full is not None or op in ("insert", "replace"):
        e["fullDocument"] = full
    return json.dumps(e)


def test_current_state_ignores_file_order_and_redeliveries(spark):
    # Events, tokens and document keys are made up for the test; the last row is deliberately broken.
    rows = [
        _event("b", "update", 10, 2, "d1", {"id": "1", "title": "new"}),
        _event("a", "insert", 10, 1, "d1", {"id": "1", "title": "old"}),
        _event("a", "insert", 10, 1, "d1", {"id": "1", "title": "old"}),
        _event("c", "insert", 5, 0, "d2", {"id": 2, "title": "x", "releaseYear": 1999}),
        _event("d", "delete", 6, 0, "d2"),
        _event("e", "insert", 7, 0, "d3", {"id": "3"}),
        "{not json",
    ]
    df = spark.createDataFrame([(r,) for r in rows], "event string")
    state = {r.doc_key: (r.id, r.title, r.t, r.i) for r in current_state(flatten_changes(df), ["id", "title"]).collect()}
    assert state == {"d1": ("1", "new", 10, 2), "d3": ("3", None, 7, 0)}


def test_numbers_become_text_and_copies_counted(spark):
    rows = [_event("c", "insert", 5, 0, "d2", {"id": 2, "releaseYear": 1999})] * 3
    df = spark.createDataFrame([(r,) for r in rows], "event string")
    (r,) = flatten_changes(df).collect()
    assert (r.id, r.releaseYear, r.copies, r.full_doc_null) == ("2", "1999", 3, False)


def test_destination_prefix(spark):
    from pyspark.sql import functions as F
    from keyflow.operators.changes import destination

    df = spark.createDataFrame([("test", "movies")], "db string, coll string")
    (r,) = df.select(destination(F.col("db"), F.col("coll")).alias("a"), destination(F.col("db"), F.col("coll"), "cdc").alias("b")).collect()
    assert (r.a, r.b) == ("test.movies", "cdc.test.movies")


def _events(base):
    import os

    import pyarrow.parquet as pq

    return [r["event"] for r in pq.read_table(os.path.join(base, "change_events.parquet")).to_pylist()]


def test_schemaless_decode_parses_what_json_parses(spark, data_dir):
    parsed = 0
    for e in _events(data_dir):
        try:
            json.loads(e)
            parsed += 1
        except ValueError:
            pass
    df = changes.decode_schemaless_events(spark, data_dir)
    assert df.count() == len(_events(data_dir))
    assert df.where("doc IS NOT NULL").count() == parsed


def test_stream_dedupe_within_allowed_error(spark, data_dir):
    import collections

    from keyflow.streaming import jobs

    rows = collections.Counter()
    for e in _events(data_dir):
        try:
            doc = json.loads(e)
        except ValueError:
            continue
        token = doc.get("_id", {}).get("_data") if isinstance(doc, dict) and isinstance(doc.get("_id"), dict) else None
        if isinstance(token, str):
            rows[token] += 1
    got = collections.Counter(r.token for r in jobs.stream_dedupe_changes(spark, data_dir).collect())
    assert set(got) == set(rows)
    assert all(1 <= got[t] <= rows[t] for t in rows)
