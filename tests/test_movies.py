"""Movie and rating jobs against their cross-check SQL, plus decoder and join edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from keyflow.functions.json import decode_columns
from keyflow.operators.joins import versioned_join
from keyflow.plans import movies
from conftest import assert_same, duck

CASES = [
    (movies.decode_movie_payloads, movies.DECODE_MOVIE_PAYLOADS_SQL),
    (movies.decode_rating_payloads, movies.DECODE_RATING_PAYLOADS_SQL),
    (movies.payload_quarantine, movies.PAYLOAD_QUARANTINE_SQL),
    (movies.validate_movie_documents, movies.VALIDATE_MOVIE_DOCUMENTS_SQL),
    (movies.latest_movie_table, movies.LATEST_MOVIE_TABLE_SQL),
    (movies.latest_rating_table, movies.LATEST_RATING_TABLE_SQL),
    (movies.rekey_movies_by_id, movies.REKEY_MOVIES_BY_ID_SQL),
    (movies.rated_movies_versioned_join, movies.RATED_MOVIES_VERSIONED_JOIN_SQL),
    (movies.unmatched_ratings, movies.UNMATCHED_RATINGS_SQL),
    (movies.rated_movies_latest_join, movies.RATED_MOVIES_LATEST_JOIN_SQL),
    (movies.movie_rating_summary, movies.MOVIE_RATING_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_rating_decoder_rules(spark):
    # Payloads made up for the test, several deliberately broken.
    rows = [
        ('{"id":"1","rating":"5"}', 5, True),
        ('{"id":"1","rating":5}', 5, True),
        ('{"id":"1"}', None, True),
        ('{"id":"1","rating":null}', None, True),
        ('{"id":"1","rating":" -7 "}', -7, True),
        ('{"id":"1","rating":"x"}', None, False),
        ('{"id":"1","rating":""}', None, False),
        ('{"id":"1","rating":7.5}', None, False),
        ('{"id":"1","rating":"7.5"}', None, False),
        ('{"id":"1","rating":1,"user":"u"}', None, False),
        ('{bad', None, False),
        ("[1]", None, False),
        (None, None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "v string")
    got = decode_columns(df, F.col("v"), movies.RATING_FIELDS).collect()
    for r, (text, rating, valid) in zip(got, rows):
        assert (r.v, r.rating, r.valid) == (text, rating, valid), text


def test_movie_decoder_numbers_as_text(spark):
    rows = ['{"id":7,"title":null,"releaseYear":1994}', '{"id":"1","title":{"a":1}}', r'{"i\u0064" : 1.50,"title":"id: 3, \"id\":4","releaseYear":1e3}']
    a, b, c = decode_columns(spark.createDataFrame([(r,) for r in rows], "v string"), F.col("v"), movies.MOVIE_FIELDS).collect()
    assert (a.id, a.title, a.releaseYear, a.valid) == ("7", None, "1994", True)
    assert (b.id, b.valid) == (None, False)
    assert (c.id, c.title, c.releaseYear) == ("1.50", 'id: 3, "id":4', "1e3")


def test_versioned_join_fixture(spark):
    t0 = dt.datetime(2024, 1, 1)
    ts = lambda s: t0 + dt.timedelta(seconds=s)
    table = spark.createDataFrame(
        [("1", ts(2), 0, 1, "A", False), ("1", ts(4), 0, 2, "B", False), ("1", ts(6), 0, 3, None, True),
         ("3", ts(1), 0, 4, "C", False)],
        "k string, t timestamp, p int, o long, title string, deleted boolean",
    )
    stream = spark.createDataFrame(
        [("1", ts(1), 0, 10, 3), ("1", ts(2), 0, 11, 5), ("1", ts(5), 0, 12, 7), ("1", ts(7), 0, 13, 9), ("2", ts(8), 0, 14, 1),
         ("3", ts(10), 0, 15, 2), ("1", ts(11), 0, 16, 4)],
        "k string, t timestamp, p int, o long, v long",
    )
    # Rows 15 and 16 sit in blocks that hold no table change, so their versions are carried.
    want = {10: (None, False), 11: ("A", True), 12: ("B", True), 13: (None, True), 14: (None, False),
            15: ("C", True), 16: (None, True)}
    for seconds in (3, None):
        out = versioned_join(table, stream, "k", "t", ["p", "o"], ["p", "o"], ["title"], "deleted", block_seconds=seconds)
        got = {r.o: (r.version.title if r.version else None, r.seen) for r in out.collect()}
        assert got == want


def test_encoded_rated_movies_parse_back(spark, sf001):
    enc = movies.encode_rated_movies(spark, sf001)
    rows = {(r.partition, r.offset): r for r in movies.rated_movies_versioned_join(spark, sf001).collect()}
    got = enc.collect()
    assert len(got) == len(rows)
    for r in got:
        doc = json.loads(bytes(r.value).decode("utf-8"))
        src = rows[(r.partition, r.offset)]
        assert set(doc) == {"id", "title", "releaseYear", "ratedMovie"}
        assert (doc["id"], doc["title"], doc["releaseYear"], doc["ratedMovie"]) == (
            src.id, src.title, src.releaseYear, src.ratedMovie)
        assert bytes(r.key).decode("utf-8") == src.id


def test_versioned_and_unmatched_cover_every_rating(spark, sf001):
    matched = movies.rated_movies_versioned_join(spark, sf001).select("partition", "offset")
    lost = movies.unmatched_ratings(spark, sf001).select("partition", "offset")
    eligible = movies.rating_records(spark, sf001).where(F.col("key").isNotNull() & F.col("valid"))
    assert matched.join(lost, ["partition", "offset"]).count() == 0
    assert matched.count() + lost.count() == eligible.count()


def test_document_rules(spark):
    from keyflow.functions.json import parse
    from keyflow.operators.validation import document_errors

    cases = [
        ('{"id":"1"}', []),
        ('{"id":"1","x":2}', []),
        ("{}", ["missing_id"]),
        ('{"id":1}', ["id_type"]),
        ('{"id":"1","title":null}', ["title_type"]),
        ('{"id":null,"releaseYear":1999}', ["id_type", "releaseYear_type"]),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "doc string")
    got = [r.e for r in df.select(document_errors(parse("doc")).alias("e")).collect()]
    assert got == [want for _, want in cases]
