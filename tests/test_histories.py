"""Histories built by split scans, against short models that apply one change after the other."""

from __future__ import annotations

import json
import random

import pytest

from keyflow.operators.changes import document_versions, flatten_changes, in_namespace
from keyflow.operators.scans import Running, offset_blocks, running
from keyflow.plans import changes, movies
from conftest import canon, spark_rows
from pyspark.sql import functions as F

FIELDS = ["id", "title", "releaseYear"]


class Number(str):
    """A JSON number as it is written."""


def _versions(events: list[str]) -> list[tuple]:
    """Apply the events of every document in turn."""
    known = {}
    for text in events:
        try:
            e = json.loads(text, parse_float=Number, parse_int=Number)
            if isinstance(e["_id"]["_data"], str) and not isinstance(e["_id"]["_data"], Number):
                known[e["_id"]["_data"]] = e
        except (ValueError, KeyError, TypeError):
            continue
    by_doc = {}
    for token, e in known.items():
        if e["ns"] == {"db": "test", "coll": "movies"}:
            time = e["clusterTime"]["$timestamp"]
            by_doc.setdefault(e["documentKey"]["_id"]["$oid"], []).append((int(time["t"]), int(time["i"]), token, e))
    rows = []
    for key, own in by_doc.items():
        own.sort(key=lambda x: x[:3])
        doc = None
        for n, (t, i, token, e) in enumerate(own):
            if e["operationType"] == "delete":
                doc = None
            elif e["operationType"] == "update" and doc is not None:
                edit = e["updateDescription"]
                doc = {f: v for f, v in (doc | edit["updatedFields"]).items() if f not in edit["removedFields"]}
            else:
                doc = e.get("fullDocument")
            if doc is not None:
                end = own[n + 1][:2] if n + 1 < len(own) else (None, None)
                rows.append((token, key, t, i, *[doc[f] if isinstance(doc.get(f), str) else None for f in FIELDS], *end))
    return canon(rows)


def test_document_history_matches_the_model(spark, data_dir):
    events = [r.event for r in spark.read.parquet(f"{data_dir}/change_events.parquet").collect()]
    assert spark_rows(changes.movie_document_history(spark, data_dir)) == _versions(events)


def test_document_history_of_random_events(spark):
    """Events made up for the test: updates of missing documents, numbers of any form, removed fields."""
    rng, texts = random.Random(3), []
    numbers = ["1.50", "1e3", "1994.0", "-0", '"1994"', "null", "true", '"a \\" 5, b"']
    for n in range(600):
        op = rng.choice(["insert", "replace", "update", "update", "update", "update", "delete"])
        fields = ", ".join(f'"{f}": {rng.choice(numbers)}' for f in rng.sample(FIELDS, rng.randint(0, 3)))
        full = "" if op == "delete" else rng.choice(['"fullDocument": null,', "", f'"fullDocument": {{{fields}}},', f'"fullDocument": {{"x": [1.0, "]"], {fields or chr(34) + "y" + chr(34) + ": 1"}}},'])
        edits = ", ".join(f'"{f}": {rng.choice(numbers)}' for f in rng.sample(FIELDS, rng.randint(0, 2)))
        edit = f'"updateDescription": {{"updatedFields": {{{edits}}}, "removedFields": {json.dumps(rng.sample(FIELDS, rng.randint(0, 1)))}}},' if op == "update" else ""
        texts.append(
            f'{{{edit} {full} "_id": {{"_data": "t{n:04}"}}, "operationType": "{op}", "clusterTime": {{"$timestamp": {{"t": {rng.randint(1, 60)}, "i": {rng.randint(1, 3)}}}}},'
            f' "ns": {{"db": "test", "coll": "movies"}}, "documentKey": {{"_id": {{"$oid": "d{rng.choice([0, 0, 0, 1, 2, 3])}"}}}}}}'
        )
    events = spark.createDataFrame([(t,) for t in texts + texts[:50]], "event string")
    got = document_versions(in_namespace(flatten_changes(events), "test", "movies"), FIELDS)
    assert spark_rows(got) == _versions(texts)


def _revisions(changes_in_order: list) -> list[tuple]:
    """Apply the records of both tables in turn."""
    catalogue, ratings, made, rows = {}, {}, {}, []
    for r, is_rating in changes_in_order:
        id_ = r.rkey if is_rating else r.movie_id
        before = catalogue.get(id_), ratings.get(id_)
        table = ratings if is_rating else catalogue
        if r.deleted:
            table.pop(id_, None)
        else:
            table[id_] = r
        movie, rating = before if r.deleted else (catalogue.get(id_), ratings.get(id_))
        if movie and rating:
            place = movie.partition, movie.offset
            made[place] = made.get(place, 0) + 1
            rows.append((*place, made[place], r.timestamp, id_, movie.title, movie.releaseYear, None if r.deleted else rating.rating, r.deleted))
    return canon(rows)


def test_rated_movie_changelog_matches_the_model(spark, data_dir):
    catalogue = movies.movie_changes(movies.movie_records(spark, data_dir)).collect()
    ratings = movies.rating_changes(movies.rating_records(spark, data_dir)).collect()
    order = sorted([(r, False) for r in catalogue] + [(r, True) for r in ratings], key=lambda x: (x[0].timestamp, x[1], x[0].partition, x[0].offset))
    got = movies.rated_movie_changelog(spark, data_dir)
    assert spark_rows(got) == _revisions(order)
    last = got.groupBy("id").agg(F.max_by(F.struct("title", "releaseYear", "ratedMovie", "deleted"), F.struct("timestamp", "partition", "offset", "revision")).alias("r"))
    joined = movies.latest_movie_table(spark, data_dir).join(movies.latest_rating_table(spark, data_dir).select(F.col("key").alias("id"), "rating"), "id")
    assert spark_rows(last.where("not r.deleted").select("id", "r.title", "r.ratedMovie")) == spark_rows(joined.select("id", "title", "rating"))


@pytest.mark.parametrize("width", [1, 3, 100])
def test_next_value_across_blocks(spark, width):
    rows = [(k, o, None if o % 4 == 0 else o) for k in "ab" for o in range(0, 20, 1 + (k == "b"))]
    df = spark.createDataFrame(rows, "k string, offset long, v long")
    got = running(df, ["k"], [F.col("offset")], offset_blocks(F.lit(0), "offset", width), [Running("n", "next", F.col("v"))])
    following = {(k, o): rows[i + 1][2] if i + 1 < len(rows) and rows[i + 1][0] == k else None for i, (k, o, _) in enumerate(rows)}
    assert {(r.k, r.offset): r.n for r in got.collect()} == following
