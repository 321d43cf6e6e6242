"""Jobs over an exported database change stream of the movie collection and its neighbours.

The watched collection is ``test.movies``; events of other namespaces are routed elsewhere or
ignored. Rows that are not JSON objects with a string resume token go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import utf8_text
from keyflow.functions.json import parse, string_at
from keyflow.operators.changes import (
    DOC_KEY,
    current_state,
    destination,
    document_versions,
    flatten_changes,
    in_namespace,
    split_valid,
)
from keyflow.operators.joins import versioned_join
from keyflow.operators.scans import RangeBlocks, Running, running
from keyflow.operators.validation import document_errors
from keyflow.plans import sql_fragments as sqlf
from keyflow.plans.movies import rating_records
from keyflow.sources.tables import read_table

DB, COLL = "test", "movies"
MOVIE_STATE = ["id", "title", "releaseYear"]


def changes(spark: SparkSession, base: str) -> DataFrame:
    return flatten_changes(read_table(spark, base, "change_events"))


def movie_changes(spark: SparkSession, base: str) -> DataFrame:
    return in_namespace(changes(spark, base), DB, COLL)


def flatten_change_events(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per distinct change event."""
    return changes(spark, base).select(
        "token", "op", "t", "i", "cluster_time", "db", "coll", "doc_key", "id", "title",
        "releaseYear", "rating", "full_doc_null", "updated_fields", "removed_fields",
    )


def change_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the change table that are not events."""
    return split_valid(read_table(spark, base, "change_events"))[1]


def dedupe_change_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """One row per event identity with the number of rows that carried it."""
    return changes(spark, base).select("token", "op", "doc_key", "copies")


def change_feed_current_movies(spark: SparkSession, base: str) -> DataFrame:
    """The current movie collection folded from its change events."""
    return current_state(movie_changes(spark, base), MOVIE_STATE).select(
        "doc_key", "id", "title", "releaseYear", "t", "i"
    )


def change_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The watched collection's distinct events for its destination topic, in cluster-time order."""
    kept = movie_changes(spark, base)
    return kept.select(
        destination(F.col("db"), F.col("coll")).alias("topic"), "token", "t", "i", "event"
    ).orderBy("t", "i", "token")


def change_destinations(spark: SparkSession, base: str, prefix: str = "") -> DataFrame:
    """Every distinct event with the topic its namespace routes to."""
    ev = changes(spark, base).where(F.col("db").isNotNull() & F.col("coll").isNotNull())
    return ev.select("token", "db", "coll", destination(F.col("db"), F.col("coll"), prefix).alias("topic"))


def change_update_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each update event with the document's current full state, null once deleted."""
    ev = movie_changes(spark, base)
    state = current_state(ev, MOVIE_STATE).select(
        "doc_key", F.col("id").alias("cur_id"), F.col("title").alias("cur_title"),
        F.col("releaseYear").alias("cur_year"), F.lit(True).alias("current_exists"),
    )
    updates = ev.where(F.col("op") == "update").select("token", "doc_key", "t", "i")
    joined = updates.join(state, "doc_key", "left")
    return joined.select(
        "token", "doc_key", "t", "i", F.col("cur_id").alias("id"), F.col("cur_title").alias("title"),
        F.col("cur_year").alias("releaseYear"),
        F.coalesce(F.col("current_exists"), F.lit(False)).alias("current_exists"),
    )


def change_document_validation(spark: SparkSession, base: str) -> DataFrame:
    """Inserted and replacing movie documents checked against the collection's rules."""
    ev = movie_changes(spark, base).where(
        F.col("op").isin("insert", "replace") & ~F.col("full_doc_null")
    )
    errors = document_errors(parse(F.col("event")), "$.fullDocument")
    return ev.select("token", "doc_key", errors.alias("errors")).select(
        "token", "doc_key", (F.size("errors") == 0).alias("valid"), "errors"
    )


def decode_schemaless_events(spark: SparkSession, base: str) -> DataFrame:
    """Change events of any shape as dynamic values, with what routing needs pulled out."""
    raw = read_table(spark, base, "change_events")
    doc = parse(F.col("event"))
    return raw.select(
        "event",
        doc.alias("doc"),
        F.schema_of_variant(doc).alias("shape"),
        string_at(doc, "$._id._data").alias("token"),
        string_at(doc, "$.operationType").alias("op"),
        string_at(doc, "$.ns.db").alias("db"),
        string_at(doc, "$.ns.coll").alias("coll"),
        string_at(doc, DOC_KEY).alias("doc_key"),
    )


def movie_document_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each movie document, rebuilt from its change events, with when it ended."""
    return document_versions(movie_changes(spark, base), MOVIE_STATE)


def movie_versions(ev: DataFrame) -> DataFrame:
    """Movie versions from change events: sets by string id, removals of a document's last id.

    A removal (delete, or update without a full document) names no id, so the id a document last
    had is carried forward per document with an ordered scan in (t, i) order.
    """
    has_doc = F.col("op").isin("insert", "replace", "update") & ~F.col("full_doc_null")
    removes = (F.col("op") == "delete") | ((F.col("op") == "update") & F.col("full_doc_null"))
    marked = ev.where(F.col("doc_key").isNotNull() & (has_doc | removes)).select(
        "doc_key", "t", "i", "token", "title", "releaseYear",
        has_doc.alias("sets_doc"),
        F.when(has_doc, F.struct(F.col("id").alias("id"), F.col("id_is_text").alias("text"))).alias("doc_id"),
    )
    scanned = running(
        marked,
        keys=["doc_key"],
        order=[F.col("t"), F.col("i"), F.col("token")],
        blocks=RangeBlocks(),
        specs=[Running("last_id", "last", F.col("doc_id"), inclusive=False)],
    )
    sets = scanned.where(F.col("sets_doc") & F.col("doc_id.text")).select(
        F.col("doc_id.id").alias("movie_id"), F.lit(False).alias("deleted"), "title", "releaseYear", "t", "i"
    )
    gone = scanned.where(~F.col("sets_doc") & F.col("last_id.text")).select(
        F.col("last_id.id").alias("movie_id"), F.lit(True).alias("deleted"),
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("releaseYear"), "t", "i",
    )
    return sets.unionByName(gone).withColumn("time", F.timestamp_seconds("t"))


def cdc_rated_movies(spark: SparkSession, base: str) -> DataFrame:
    """Each rating with the movie version, taken from the change feed, current when it arrived."""
    versions = movie_versions(movie_changes(spark, base))
    ratings = rating_records(spark, base).where(F.col("key").isNotNull() & F.col("valid")).select(
        utf8_text("key").alias("movie_id"), F.col("timestamp").alias("time"), "partition", "offset", "rating"
    )
    joined = versioned_join(
        versions, ratings, key="movie_id", time="time", table_order=["t", "i"],
        stream_order=["partition", "offset"], payload=["title", "releaseYear"], deleted="deleted",
    ).where(F.col("version").isNotNull())
    return joined.select(
        "partition", "offset", F.col("movie_id").alias("id"), F.col("version.title").alias("title"),
        F.col("version.releaseYear").alias("releaseYear"), F.col("rating").alias("ratedMovie"),
    )


# Cross-check SQL (DuckDB) restating what the jobs above return.
def _str(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN json_extract_string(j, '{path}') END"


_FD = "$.fullDocument"
_EVENTS = f"""(
  SELECT token, event, copies, j,
    {_str('$.operationType')} AS op,
    TRY_CAST(json_extract(j, '$.clusterTime."$timestamp".t') AS BIGINT) AS t,
    TRY_CAST(json_extract(j, '$.clusterTime."$timestamp".i') AS BIGINT) AS i,
    {_str('$.ns.db')} AS db, {_str('$.ns.coll')} AS coll,
    {_str('$.documentKey._id."$oid"')} AS doc_key,
    {sqlf.json_text('j', _FD + '.id')} AS id,
    json_type(j, '{_FD}.id') = 'VARCHAR' AS id_is_text,
    {sqlf.json_text('j', _FD + '.title')} AS title,
    {sqlf.json_text('j', _FD + '.releaseYear')} AS releaseYear,
    CASE WHEN json_type(j, '{_FD}.rating') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '{_FD}.rating') AS BIGINT) END AS rating,
    coalesce(json_type(j, '{_FD}'), 'NULL') = 'NULL' AS full_doc_null,
    CASE WHEN json_type(j, '$.updateDescription.updatedFields') = 'OBJECT'
         THEN list_sort(json_keys(j, '$.updateDescription.updatedFields')) END AS updated_fields,
    CASE WHEN json_type(j, '$.updateDescription.removedFields') = 'ARRAY'
         THEN list_sort(json_extract_string(j, '$.updateDescription.removedFields[*]')) END AS removed_fields
  FROM (SELECT token, min(event) AS event, count(*) AS copies, min(event) AS j
        FROM (SELECT event, CASE WHEN json_type(j0, '$._id._data') = 'VARCHAR'
                                 THEN json_extract_string(j0, '$._id._data') END AS token
              FROM (SELECT event, CASE WHEN json_valid(event) THEN event END AS j0 FROM change_events))
        WHERE token IS NOT NULL GROUP BY token))"""

_MOVIE_EVENTS = f"(SELECT * FROM {_EVENTS} WHERE db = '{DB}' AND coll = '{COLL}')"

FLATTEN_CHANGE_EVENTS_SQL = f"""
SELECT token, op, t, i, to_timestamp(t) AS cluster_time, db, coll, doc_key, id, title, releaseYear,
       rating, full_doc_null, updated_fields, removed_fields
FROM {_EVENTS}
"""

DEDUPE_CHANGE_REDELIVERIES_SQL = f"SELECT token, op, doc_key, copies FROM {_EVENTS}"

_CURRENT = f"""(
  SELECT doc_key, id, title, releaseYear, t, i FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY t DESC, i DESC, token DESC) AS rn
    FROM {_MOVIE_EVENTS} WHERE doc_key IS NOT NULL)
  WHERE rn = 1 AND coalesce(op, '') <> 'delete' AND NOT full_doc_null)"""

CHANGE_FEED_CURRENT_MOVIES_SQL = f"SELECT * FROM {_CURRENT}"

CHANGE_FEED_INGEST_SQL = f"""
SELECT db || '.' || coll AS topic, token, t, i, event FROM {_MOVIE_EVENTS}
"""

CHANGE_DESTINATIONS_SQL = f"""
SELECT token, db, coll, db || '.' || coll AS topic FROM {_EVENTS}
WHERE db IS NOT NULL AND coll IS NOT NULL
"""

CHANGE_UPDATE_LOOKUP_SQL = f"""
SELECT u.token, u.doc_key, u.t, u.i, c.id, c.title, c.releaseYear, c.doc_key IS NOT NULL AS current_exists
FROM {_MOVIE_EVENTS} u LEFT JOIN {_CURRENT} c ON u.doc_key = c.doc_key
WHERE u.op = 'update'
"""

CHANGE_DOCUMENT_VALIDATION_SQL = f"""
SELECT token, doc_key, len(errors) = 0 AS valid, errors FROM (
  SELECT token, doc_key, list_sort(list_filter([
      CASE WHEN json_type(j, '{_FD}.id') IS NULL THEN 'missing_id' END,
      CASE WHEN json_type(j, '{_FD}.id') <> 'VARCHAR' THEN 'id_type' END,
      CASE WHEN json_type(j, '{_FD}.title') <> 'VARCHAR' THEN 'title_type' END,
      CASE WHEN json_type(j, '{_FD}.releaseYear') <> 'VARCHAR' THEN 'releaseYear_type' END
    ], lambda x: x IS NOT NULL)) AS errors
  FROM {_MOVIE_EVENTS} WHERE op IN ('insert', 'replace') AND NOT full_doc_null)
"""

_VERSIONS = f"""(
  SELECT CASE WHEN sets_doc THEN id ELSE prev.id END AS movie_id, NOT sets_doc AS deleted,
         CASE WHEN sets_doc THEN title END AS title, CASE WHEN sets_doc THEN releaseYear END AS releaseYear,
         to_timestamp(t) AS time, t, i
  FROM (
    SELECT *, last_value(CASE WHEN sets_doc THEN {{'id': id, 'text': id_is_text}} END IGNORE NULLS) OVER (
             PARTITION BY doc_key ORDER BY t, i, token ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM (SELECT *, op IN ('insert', 'replace', 'update') AND NOT full_doc_null AS sets_doc,
                 op = 'delete' OR (op = 'update' AND full_doc_null) AS removes
          FROM {_MOVIE_EVENTS} WHERE doc_key IS NOT NULL)
    WHERE sets_doc OR removes)
  WHERE (sets_doc AND id_is_text) OR (NOT sets_doc AND prev.text))"""

_RATINGS = sqlf.decoded("rating_log", {"id": "text", "rating": "int"})

CDC_RATED_MOVIES_SQL = f"""
SELECT partition, "offset", movie_id AS id, cur.title AS title, cur.releaseYear AS releaseYear,
       rating AS ratedMovie
FROM (
  SELECT *, last_value(CASE WHEN side = 0 THEN {{'deleted': deleted, 'title': title, 'releaseYear': releaseYear}} END
                       IGNORE NULLS) OVER (PARTITION BY movie_id ORDER BY time, side, o1, o2
                                           ROWS UNBOUNDED PRECEDING) AS cur
  FROM (
    SELECT movie_id, time, 0 AS side, t AS o1, i AS o2, deleted, title, releaseYear,
           NULL::INTEGER AS partition, NULL::BIGINT AS "offset", NULL::BIGINT AS rating FROM {_VERSIONS}
    UNION ALL
    SELECT {sqlf.utf8_text('key')}, timestamp, 1, partition, "offset", NULL, NULL, NULL, partition, "offset", rating
    FROM {_RATINGS} WHERE key IS NOT NULL AND valid))
WHERE side = 1 AND cur IS NOT NULL AND NOT cur.deleted
"""

CHANGE_QUARANTINE_SQL = """
SELECT event FROM change_events
WHERE NOT coalesce(json_valid(event) AND json_type(CASE WHEN json_valid(event) THEN event END, '$._id._data') = 'VARCHAR', false)
"""
