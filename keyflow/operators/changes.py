"""Database change events: parse, de-duplicate, flatten, route and fold into current state.

A change event is a JSON object with a resume token ``_id._data`` (its identity), an
``operationType`` (insert, update, replace, delete), a cluster time ``{t, i}``, a namespace
``ns {db, coll}``, a document key ``documentKey._id.$oid``, the ``fullDocument`` for inserts and
replaces (and, looked up later, for updates) and an ``updateDescription`` for updates. A connector
restart re-sends events verbatim, so one token is one event however many rows carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.json import is_integer_kind, kind, parse, settled, string_at, text_at
from keyflow.operators.scans import Running, block_by_range, running

TOKEN = "$._id._data"
DOC_KEY = "$.documentKey._id['$oid']"


def with_token(events: DataFrame, text: str = "event") -> DataFrame:
    """Add ``doc`` (the parsed variant) and ``token``; rows without a string token are invalid."""
    v = parse(F.col(text))
    return events.select("*", v.alias("doc")).withColumn("token", string_at(F.col("doc"), TOKEN))


def split_valid(events: DataFrame, text: str = "event") -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``token``, rows to quarantine) of a change-event table."""
    parsed = settled(with_token(events, text))
    good = parsed.where(F.col("token").isNotNull())
    bad = parsed.where(F.col("token").isNull()).select(*events.columns)
    return good, bad


def one_per_token(valid: DataFrame, text: str = "event") -> DataFrame:
    """One row per token: ``token``, the event text (the least if copies differ) and ``copies``."""
    return valid.groupBy("token").agg(F.min(text).alias(text), F.count(F.lit(1)).alias("copies"))


def event_columns(doc: Column, text: Column) -> dict[str, Column]:
    """Typed columns of a parsed change event; numbers in text fields come from its ``text``."""
    fd = "$.fullDocument"
    fd_kind = kind(doc, fd)
    rating_kind = kind(doc, f"{fd}.rating")
    updated = F.map_keys(F.try_variant_get(doc, "$.updateDescription.updatedFields", "map<string,variant>"))
    removed = F.try_variant_get(doc, "$.updateDescription.removedFields", "array<string>")
    return {
        "op": string_at(doc, "$.operationType"),
        "t": F.try_variant_get(doc, "$.clusterTime['$timestamp'].t", "bigint"),
        "i": F.try_variant_get(doc, "$.clusterTime['$timestamp'].i", "bigint"),
        "db": string_at(doc, "$.ns.db"),
        "coll": string_at(doc, "$.ns.coll"),
        "doc_key": string_at(doc, DOC_KEY),
        "id": text_at(doc, f"{fd}.id", text)[0],
        "id_is_text": kind(doc, f"{fd}.id") == "STRING",
        "title": text_at(doc, f"{fd}.title", text)[0],
        "releaseYear": text_at(doc, f"{fd}.releaseYear", text)[0],
        "rating": F.when(is_integer_kind(rating_kind), F.try_variant_get(doc, f"{fd}.rating", "bigint")),
        "full_doc_null": fd_kind.isNull() | (fd_kind == "VOID"),
        "updated_fields": F.array_sort(updated),
        "removed_fields": F.array_sort(removed),
    }


def flatten_changes(events: DataFrame, text: str = "event") -> DataFrame:
    """One typed row per distinct event of a change-event table."""
    good, _ = split_valid(events, text)
    # A column of its own keeps the parse from being repeated in every field.
    once = one_per_token(good, text).withColumn("_doc", parse(F.col(text)))
    cols = event_columns(F.col("_doc"), F.col(text))
    flat = once.select("token", text, "copies", *[c.alias(n) for n, c in cols.items()]).withColumn(
        "cluster_time", F.timestamp_seconds("t")
    )
    return settled(flat)


def in_namespace(changes: DataFrame, db: str, coll: str) -> DataFrame:
    """Events of one watched collection."""
    return changes.where((F.col("db") == F.lit(db)) & (F.col("coll") == F.lit(coll)))


def destination(db: Column, coll: Column, prefix: str = "") -> Column:
    """Topic name of a namespace: ``db.coll``, preceded by ``prefix.`` when a prefix is set."""
    name = F.concat_ws(".", db, coll)
    return F.concat(F.lit(prefix + "."), name) if prefix else name


def current_state(changes: DataFrame, payload: list[str]) -> DataFrame:
    """Per document the state after its last event in (t, i) order.

    The document is absent when that event is a delete or carries no full document. Applying
    events by cluster time, not arrival, makes the result independent of file order and of
    redeliveries. ``max_by`` aggregates map-side first, so a busy document is not one task.
    """
    order = F.struct("t", "i", "token")
    last = F.max_by(F.struct("op", "full_doc_null", "t", "i", *payload), order)
    folded = changes.where(F.col("doc_key").isNotNull()).groupBy("doc_key").agg(last.alias("s"))
    exists = ~F.coalesce(F.col("s.op") == F.lit("delete"), F.lit(False)) & ~F.col("s.full_doc_null")
    return folded.where(exists).select(
        "doc_key", *[F.col(f"s.{c}").alias(c) for c in payload], F.col("s.t").alias("t"), F.col("s.i").alias("i")
    )


def document_versions(changes: DataFrame, fields: list[str], text: str = "event") -> DataFrame:
    """Every version of each document, with ``end_t`` and ``end_i``, the time of its next event.

    Takes flattened changes with their ``text``. An insert or replace sets the whole document, an
    update changes the fields that it names, and a delete ends the document. The full document of an
    update was looked up later, so it is used only if the document doesn't exist when the update comes.
    Events apply in (t, i, token) order; one row per event after which the document exists. Events of
    other types change nothing, and those without a document key belong to no document.

    Two scans split a document's events into blocks. The first finds which events set a document whole,
    from the last one that did so or removed it; the second carries each field on from the last event
    that touched it. A document with any number of events is spread over tasks.
    """
    order = [F.col("t"), F.col("i"), F.col("token")]
    place = F.struct(*order)
    events = changes.where(F.col("doc_key").isNotNull()).withColumn("_op", F.coalesce("op", F.lit("")))
    update, full = F.col("_op") == "update", ~F.col("full_doc_null")
    doc = parse(F.when(update, F.col(text)))
    edits = "$.updateDescription.updatedFields"
    # A field's edit: null if the update leaves it alone, else a struct with its new value.
    named = lambda names, f: F.coalesce(F.array_contains(names, f), F.lit(False))
    edit = lambda f: (
        F.when(named("removed_fields", f), F.struct(F.lit(None).cast("string").alias("value")))
        .when(named("updated_fields", f), F.struct(text_at(F.col("_doc"), f"{edits}.{f}", F.col(text))[0].alias("value")))
    )
    sets = F.col("_op").isin("insert", "replace")
    events = settled(
        events.select("doc_key", "token", "t", "i", "_op", "full_doc_null", *fields, "updated_fields", "removed_fields", text, doc.alias("_doc"))
        .select("doc_key", "token", "t", "i", "_op", "full_doc_null", *fields, *[F.when(update, edit(f)).alias(f"_{f}") for f in fields])
    )
    blocked = block_by_range(events, ["doc_key"], order, "_piece")
    decided = running(blocked, ["doc_key"], order, [F.col("_piece")], [
        Running("_fixed", "last", F.when(sets | (F.col("_op") == "delete"), F.struct(place.alias("at"), (sets & full).alias("there"))), inclusive=False),
        Running("_filled", "last", F.when(update & full, place), inclusive=False),
    ])
    there = F.coalesce(F.col("_fixed.there") | (F.col("_filled") > F.col("_fixed.at")), F.col("_filled").isNotNull())
    decided = decided.withColumn("_before", there).drop("_fixed", "_filled")
    whole = full & (sets | (update & ~F.col("_before")))
    exists = F.when(sets, full).when(F.col("_op") == "delete", F.lit(False)).when(update, F.col("_before") | full).otherwise(F.col("_before"))
    value = lambda f: F.when(whole, F.struct(F.col(f).alias("value"))).when(F.col("_before"), F.col(f"_{f}"))
    carried = running(decided.withColumn("_exists", exists), ["doc_key"], order, [F.col("_piece")], [
        *[Running(f"_now_{f}", "last", value(f)) for f in fields],
        Running("_end", "next", F.struct("t", "i")),
    ])
    return carried.where("_exists").select(
        "token", "doc_key", "t", "i", *[F.col(f"_now_{f}.value").alias(f) for f in fields],
        F.col("_end.t").alias("end_t"), F.col("_end.i").alias("end_i"),
    )
