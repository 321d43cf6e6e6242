"""Word jobs against their cross-check SQL and hand-checked rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from keyflow.functions.text import tokenize_spaces, tokenize_words
from keyflow.plans import words
from conftest import assert_same, duck


@pytest.mark.parametrize(
    "job,sql",
    [
        (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
        (words.word_lists, words.WORD_LISTS_SQL),
        (words.line_tokens, words.LINE_TOKENS_SQL),
        (words.word_count_changelog, words.WORD_COUNT_CHANGELOG_SQL),
        (words.word_counts_per_window, words.WORD_COUNTS_PER_WINDOW_SQL),
        (words.encode_word_counts, words.ENCODE_WORD_COUNTS_SQL),
        (words.space_tokens, words.SPACE_TOKENS_SQL),
        (words.tx_word_count, words.TX_WORD_COUNT_SQL),
        (words.tx_committed_offsets, words.TX_COMMITTED_OFFSETS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


TOKEN_CASES = [
    ("Hola, hola.", ["hola", "hola"], ["Hola,", "hola."]),
    ("¿Qué más?", ["", "qué", "más"], ["¿Qué", "más?"]),
    (" a  b ", ["", "a", "b"], ["", "a", "", "b"]),
    ("a_b l'été 3.5", ["a_b", "l", "été", "3", "5"], ["a_b", "l'été", "3.5"]),
    ("...", [], ["..."]),
    ("", [""], [""]),
]


def test_tokenizers_keep_empty_like_string_split(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "t string")
    got = df.select(
        "t", tokenize_words("t", keep_empty=True).alias("w"), tokenize_spaces("t", keep_empty=True).alias("s")
    ).collect()
    want = {t: (w, s) for t, w, s in TOKEN_CASES}
    for r in got:
        assert (r.w, r.s) == want[r.t], r.t


def test_tokenizers_drop_empty_by_default(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "t string")
    for r in df.select("t", tokenize_words("t").alias("w"), tokenize_spaces("t").alias("s")).collect():
        _, w, s = next(c for c in TOKEN_CASES if c[0] == r.t)
        assert r.w == [x for x in w if x]
        assert r.s == [x for x in s if x]


def test_words_fold_case_and_keep_decomposed_accents(spark):
    # Composed é and e + combining acute are different words; Cyrillic and emoji are handled.
    df = spark.createDataFrame([("Été été ÉTÉ Привет😀мир a-b",)], "t string")
    (row,) = df.select(tokenize_words("t").alias("w")).collect()
    assert row.w == ["été", "été", "été", "привет", "мир", "a", "b"]


def test_word_count_changelog_ends_at_running_count(spark, sf001):
    log = words.word_count_changelog(spark, sf001).groupBy("word").agg(F.max("n").alias("n"))
    counts = words.running_word_count(spark, sf001)
    assert log.exceptAll(counts).count() == 0 and counts.exceptAll(log).count() == 0


def _plain_values(base, topic):
    import os

    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(base, "line_log.parquet")).to_pylist()
    return {(r["partition"], r["offset"]): r["value"] for r in rows if r["topic"] == topic}


def test_envelope_round_trip(spark, data_dir):
    """Parsing each envelope gives back exactly the record's text, decoded with replacement."""
    values = _plain_values(data_dir, words.PLAIN_TOPIC)
    wrapped = words.wrap_schema_envelope(spark, data_dir).collect()
    assert len(wrapped) == len(values)
    for r in wrapped:
        env = json.loads(r.envelope)
        assert env["schema"] == {"type": "string", "optional": False}
        assert set(env) == {"schema", "payload"}
        raw = values[(r.partition, r.offset)]
        assert env["payload"] == (None if raw is None else raw.decode("utf-8", "replace"))


def test_unwrap_matches_brute_force(spark, data_dir):
    want = {}
    for k, raw in _plain_values(data_dir, words.FILE_TOPIC).items():
        if raw is None:
            want[k] = (None, None)
            continue
        try:
            doc = json.loads(raw.decode("utf-8"))
        except ValueError:
            want[k] = (None, False)
            continue
        ok = isinstance(doc, dict) and set(doc) == {"schema", "payload"} and (doc["payload"] is None or isinstance(doc["payload"], str))
        want[k] = (doc["payload"] if ok else None, ok)
    got = {(r.partition, r.offset): (r.line, r.valid) for r in words.unwrap_schema_envelope(spark, data_dir).collect()}
    assert got == want


def test_unwrap_rules(spark):
    # Envelopes made up for the test, several deliberately malformed.
    from keyflow.functions.json import unwrap_envelope

    rows = [
        ('{"schema":{"type":"string","optional":false},"payload":"a \\u00e9"}', "a é", True),
        ('{"schema":{},"payload":null}', None, True),
        ('{"payload":"x"}', None, False),
        ('{"schema":{},"payload":"x","extra":1}', None, False),
        ('{"schema":{},"payload":5}', None, False),
        ("not json", None, False),
        (None, None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "v string")
    got = df.select("v", unwrap_envelope("v").alias("u")).collect()
    for r, (_, line, valid) in zip(got, rows):
        assert (r.u.line, r.u.valid) == (line, valid), r.v


def test_batch_counts_restart_each_batch_while_running_count_carries(spark):
    from keyflow.plans.words import batch_word_count, word_count

    df = spark.createDataFrame(
        [(0, bytearray(b"x x")), (1, bytearray(b"x X"))], "batch_id long, value binary"
    )
    per_batch = sorted((r.batch_id, r.word, r.n) for r in batch_word_count(df).collect())
    assert per_batch == [(0, "x", 2), (1, "X", 1), (1, "x", 1)]
    assert [(r.word, r.n) for r in word_count(df).collect()] == [("x", 4)]
