"""File readers and writers on small files written by the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from keyflow.plans.movies import MOVIE_FIELDS
from keyflow.sources import files as readers
from keyflow.sources import sinks


def _folder(files: dict[str, bytes]) -> str:
    d = tempfile.mkdtemp(prefix="io-", dir="/tmp")
    for name, body in files.items():
        with open(os.path.join(d, name), "wb") as f:
            f.write(body)
    return d


def test_text_lines_and_keyed_lines(spark):
    # Files made up for the test, including a line with no key.
    d = _folder({"a.txt": b"one\r\ntwo\rthree", "b.txt": b'1,{"meterId":1}\nnokey\n'})
    lines = {(os.path.basename(r.path), r.line_no): r.line for r in readers.read_file_lines(spark, d).collect()}
    assert lines == {("a.txt", 1): "one", ("a.txt", 2): "two", ("a.txt", 3): "three",
                     ("b.txt", 1): '1,{"meterId":1}', ("b.txt", 2): "nokey"}
    recs = readers.read_text_lines(spark, d, "file-content").where(F.col("path").endswith("a.txt"))
    assert sorted(bytes(r.value).decode() for r in recs.collect()) == ["one", "three", "two"]
    keyed = readers.read_keyed_lines(spark, d).where(F.col("path").endswith("b.txt")).orderBy("line_no").collect()
    assert [(r.key, r.valid) for r in keyed] == [("1", True), (None, False)]


def test_json_array_files(spark):
    # Made-up array files: one valid, one with an unknown field, one object, one empty.
    d = _folder({
        "movies-1.json": '﻿[{"id":"1","title":"A"},{"id":2,"releaseYear":1999}]'.encode(),
        "movies-2.json": b'[{"id":"3","genre":"x"}]',
        "movies-3.json": b'{"id":"4"}',
        "movies-4.json": b"[]",
    })
    loaded, rejected = readers.read_json_arrays(spark, d, MOVIE_FIELDS)
    assert sorted((r.pos, r.id, r.title, r.releaseYear) for r in loaded.collect()) == [(0, "1", "A", None), (1, "2", None, "1999")]
    assert sorted(os.path.basename(r.path) for r in rejected.collect()) == ["movies-2.json", "movies-3.json"]


def test_writers(spark):
    out = tempfile.mkdtemp(prefix="sink-", dir="/tmp")
    df = spark.createDataFrame([(3, "c", True), (1, "a", False), (2, "b", True)], "t long, topic string, ok boolean")
    sinks.write_in_order(df, f"{out}/ordered", ["t"], partitions=2)
    parts = sorted(f for f in os.listdir(f"{out}/ordered") if f.endswith(".parquet"))
    seen = [r.t for p in parts for r in spark.read.parquet(f"{out}/ordered/{p}").collect()]
    assert seen == [1, 2, 3]
    sinks.write_by_destination(df, f"{out}/dest")
    assert sorted(d for d in os.listdir(f"{out}/dest") if d.startswith("topic=")) == ["topic=a", "topic=b", "topic=c"]
    sinks.write_with_quarantine(df, "ok", f"{out}/good", f"{out}/bad")
    assert spark.read.parquet(f"{out}/good").count() == 2 and spark.read.parquet(f"{out}/bad").count() == 1
    sinks.write_lines(df.select(F.col("topic").alias("line")), f"{out}/lines")
    assert sorted(r.value for r in spark.read.text(f"{out}/lines").collect()) == ["a", "b", "c"]


def test_command_line_runner_splits_quarantine(spark, sf001):
    from keyflow.__main__ import main
    from keyflow.plans import sensors

    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    main(["plans.sensors.decode_sensor_records", "--tables", sf001, "--out", f"{out}/good", "--quarantine", f"{out}/bad"])
    good, bad = spark.read.parquet(f"{out}/good"), spark.read.parquet(f"{out}/bad")
    total = sensors.decode_sensor_records(spark, sf001)
    assert bad.where("valid").count() == 0 and good.where("not valid").count() == 0
    assert good.count() + bad.count() == total.count()
    main(["plans.changes.change_destinations", "--tables", sf001, "--out", f"{out}/dest", "--partition-by", "topic"])
    assert any(d.startswith("topic=test.movies") for d in os.listdir(f"{out}/dest"))
