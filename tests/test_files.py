"""File jobs and meter lines against brute-force Python and cross-check SQL."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from keyflow.plans import files, meters
from conftest import assert_same, duck, spark_rows, canon

INT_TEXT = re.compile(r"[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*")


def _text(v):
    if v is None or isinstance(v, str):
        return True, v
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return False, None
    return True, json.dumps(v)


def _int(v):
    if v is None:
        return True, None
    if isinstance(v, bool) or isinstance(v, float) or isinstance(v, (dict, list)):
        return False, None
    if isinstance(v, int):
        return True, v
    if INT_TEXT.fullmatch(v):
        return True, int(v.strip(" \t\r\n"))
    return False, None


def _element(e, fields):
    if not isinstance(e, dict) or set(e) - set(fields):
        return None
    out = {}
    for name, how in fields.items():
        ok, val = (_text if how == "text" else _int)(e.get(name))
        if not ok:
            return None
        out[name] = val
    return out


def brute_force_load(body: str, fields):
    if body.startswith("﻿"):
        body = body[1:]
    try:
        arr = json.loads(body)
    except ValueError:
        return None
    if not isinstance(arr, list):
        return None
    rows = [_element(e, fields) for e in arr]
    return None if any(r is None for r in rows) else rows


def _table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


@pytest.fixture(params=["sf0.1", "odd"], scope="module")
def load_dir(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def test_movie_and_rating_loads_match_brute_force(spark, load_dir):
    want_m, want_r = [], []
    for f in _table(load_dir, "array_files"):
        if "/movies-" in f["path"]:
            rows = brute_force_load(f["body"], files.MOVIE_FIELDS)
            for i, r in enumerate(rows or []):
                want_m.append((f["path"], i, r["id"], r["id"], r["title"], r["releaseYear"]))
        if "/ratings-" in f["path"]:
            rows = brute_force_load(f["body"], files.RATING_FIELDS)
            for i, r in enumerate(rows or []):
                want_r.append((f["path"], i, r["id"], r["id"], r["rating"]))
    assert spark_rows(files.movie_load_from_files(spark, load_dir)) == canon(want_m)
    assert spark_rows(files.rating_load_from_files(spark, load_dir)) == canon(want_r)
    rejected = set()
    for f in _table(load_dir, "array_files"):
        if "/movies-" in f["path"] and brute_force_load(f["body"], files.MOVIE_FIELDS) is None:
            rejected.add(f["path"])
        if "/ratings-" in f["path"] and brute_force_load(f["body"], files.RATING_FIELDS) is None:
            rejected.add(f["path"])
    assert {r.path for r in files.rejected_array_files(spark, load_dir).collect()} == rejected


def test_rated_movies_match_brute_force(spark, load_dir):
    catalogue, want = {}, []
    table = sorted(_table(load_dir, "array_files"), key=lambda f: f["path"] or "")
    for f in (f for f in table if "/movies-" in (f["path"] or "")):
        catalogue.update({r["id"]: r for r in brute_force_load(f["body"], files.MOVIE_FIELDS) or [] if r["id"] is not None})
    for f in (f for f in table if "/ratings-" in (f["path"] or "")):
        for i, r in enumerate(brute_force_load(f["body"], files.RATING_FIELDS) or []):
            if r["id"] in catalogue:
                m = catalogue[r["id"]]
                want.append((f["path"], i, m["id"], m["title"], m["releaseYear"], r["rating"]))
    assert spark_rows(files.rated_movies_from_files(spark, load_dir)) == canon(want)


def test_rated_movies_take_the_last_movie_of_an_id(spark, tmp_path):
    # File bodies made up for the test; the third is deliberately broken.
    rows = [
        ("x/movies-2.json", '[{"id":"1","title":"new"},{"id":null,"title":"none"}]'),
        ("x/movies-1.json", '[{"id":"1","title":"old"},{"id":2,"title":"two"}]'),
        ("x/movies-3.json", '[{"id":"1","title":"broken"}'),
        ("x/ratings-1.json", '[{"id":"1","rating":"5"},{"id":"1","rating":5},{"id":"2"},{"id":null,"rating":1},{"id":"9","rating":1}]'),
    ]
    spark.createDataFrame(rows, "path string, body string").write.parquet(f"{tmp_path}/array_files.parquet")
    got = sorted((r.pos, r.id, r.title, r.ratedMovie) for r in files.rated_movies_from_files(spark, str(tmp_path)).collect())
    assert got == [(0, "1", "new", 5), (1, "1", "new", 5), (2, "2", "two", None)]


def brute_force_lines(body: str):
    return re.split(r"\r\n|\r|\n", body)[:-1] if re.search(r"(\r\n|\r|\n)\Z", body) else (
        re.split(r"\r\n|\r|\n", body) if body else []
    )


def test_text_lines_match_brute_force(spark, load_dir):
    want = []
    for f in _table(load_dir, "text_files"):
        for i, line in enumerate(brute_force_lines(f["body"])):
            want.append((f["path"], i + 1, line))
    got = files.text_file_ingest(spark, load_dir).collect()
    assert canon([(r.path, r.line_no, r.line) for r in got]) == canon(want)
    for r in got:
        env = json.loads(r.value)
        assert env == {"schema": {"type": "string", "optional": False}, "payload": r.line}


def test_text_lines_match_sql(spark, data_dir):
    df = files.text_file_ingest(spark, data_dir).select("path", "line_no", "line")
    assert_same(df, duck(data_dir), files.TEXT_FILE_LINES_SQL)


def test_line_split_edges(spark):
    bodies = [("a", "x\r\ny\rz\n"), ("b", ""), ("c", "\n"), ("d", "﻿one\n\ntwo"), ("e", "\r\n\r\n")]
    df = spark.createDataFrame(bodies, "path string, body string")
    got = {}
    for r in files.file_lines(df).collect():
        got.setdefault(r.path, []).append((r.line_no, r.line))
    assert got == {
        "a": [(1, "x"), (2, "y"), (3, "z")],
        "c": [(1, "")],
        "d": [(1, "﻿one"), (2, ""), (3, "two")],
        "e": [(1, ""), (2, "")],
    }


@pytest.mark.parametrize(
    "job,sql",
    [
        (meters.meter_line_ingest, meters.METER_LINE_INGEST_SQL),
        (meters.decode_meter_events, meters.DECODE_METER_EVENTS_SQL),
        (meters.meter_latest_temperature, meters.METER_LATEST_TEMPERATURE_SQL),
        (meters.meter_readings_by_window, meters.METER_READINGS_BY_WINDOW_SQL),
    ],
    ids=["meter_line_ingest", "decode_meter_events", "meter_latest_temperature", "meter_readings_by_window"],
)
def test_meters_match_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_keyed_line_split(spark):
    # Made-up console lines, some deliberately malformed.
    df = spark.createDataFrame([('1,{"a":1,"b":2}',), ("nokey",), ("",), (" k ,v,w\r",)], "line string")
    got = [(r.key, r.value, r.valid) for r in meters.split_keyed_lines(df).collect()]
    assert got == [("1", '{"a":1,"b":2}', True), (None, None, False), (None, None, False), (" k ", "v,w\r", True)]


def test_array_files_load_whole_or_not_at_all(spark):
    # File bodies made up for the test.
    good = {
        "numbers": '[{"id":1.50,"title":"a {b} \\" ]"} , {"id":"2","releaseYear":1e3}]',
        "empty": "[]",
        "marked": '﻿[{"id":"3"}]',
    }
    bad = {
        "tail": '[{"id":"1"}] x', "string": '["{}"]', "nested": '[{"id":{"a":1}}]', "comma": '[{"id":"1"},]', "null": None,
        "gap": '[{"id":"1"} {"id":"2"}]', "word": "[x]", "object": '{"id":"1"}', "broken": '[{"id":"1"},{"id":}]',
    }
    table = spark.createDataFrame([*good.items(), *bad.items()], "path string, body string")
    loaded, rejected = files.load_array_files(table, files.MOVIE_FIELDS)
    assert {r.path for r in rejected.collect()} == set(bad)
    assert sorted((r.path, r.pos, r.id, r.title, r.releaseYear) for r in loaded.collect()) == [
        ("marked", 0, "3", None, None), ("numbers", 0, "1.50", 'a {b} " ]', None), ("numbers", 1, "2", None, "1e3"),
    ]
