"""Jobs over the movie catalogue changelog and the ratings topic.

Movie payloads are JSON objects with only ``id``, ``title`` and ``releaseYear`` (strings, numbers
taken as their text, or null); rating payloads have only ``id`` and ``rating``, where a quoted
integer rating is coerced. A null value is a delete marker, never a decoding error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import is_utf8, utf8_bytes, utf8_text
from keyflow.functions.json import decode_columns, encode_object, parse
from keyflow.operators.aggregates import latest_by_key
from keyflow.operators.joins import lookup_join, versioned_join
from keyflow.operators.scans import Running, block_by_range, running
from keyflow.operators.validation import NOT_JSON, document_errors
from keyflow.plans import sql_fragments as sqlf
from keyflow.sources.tables import read_records, read_table

MOVIE_FIELDS = {"id": "text", "title": "text", "releaseYear": "text"}
RATING_FIELDS = {"id": "text", "rating": "int"}


def decode_payloads(records: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Records with their payload decoded into ``fields`` and a ``valid`` flag.

    A value that is not well-formed UTF-8 is not a JSON document and so is invalid.
    """
    text = F.when(is_utf8("value"), utf8_text("value")).otherwise(F.lit("\u0000"))
    return decode_columns(records, F.when(F.col("value").isNotNull(), text), fields)


def _records(spark: SparkSession, base: str, name: str, distinct: bool) -> DataFrame:
    if distinct:
        return read_records(spark, base, name)
    return read_table(spark, base, name)


def movie_records(spark: SparkSession, base: str, distinct: bool = True) -> DataFrame:
    """Decoded movie records; ``distinct=False`` keeps exported copies, for idempotent folds."""
    return decode_payloads(_records(spark, base, "movie_log", distinct), MOVIE_FIELDS)


def rating_records(spark: SparkSession, base: str, distinct: bool = True) -> DataFrame:
    """Decoded rating records; ``distinct=False`` keeps exported copies, for idempotent folds."""
    return decode_payloads(_records(spark, base, "rating_log", distinct), RATING_FIELDS)


def decode_movie_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Typed movie fields per record, invalid payloads kept with ``valid`` false."""
    return movie_records(spark, base).select(
        "partition", "offset", utf8_text("key").alias("key"), "id", "title", "releaseYear", "valid"
    )


def decode_rating_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Typed rating fields per record, quoted integers coerced, invalid payloads flagged."""
    return rating_records(spark, base).select(
        "partition", "offset", utf8_text("key").alias("key"), "id", "rating", "valid"
    )


def payload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Movie and rating records whose payload does not decode, with the original bytes."""
    cols = ["topic", "partition", "offset", "key", "value", "timestamp"]
    bad_movies = movie_records(spark, base).where(F.col("valid") == F.lit(False)).select(*cols)
    bad_ratings = rating_records(spark, base).where(F.col("valid") == F.lit(False)).select(*cols)
    return bad_movies.unionByName(bad_ratings)


def validate_movie_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each non-null movie payload checked against the catalogue's document rules."""
    recs = read_records(spark, base, "movie_log", columns=["value"]).where(F.col("value").isNotNull())
    v = F.when(is_utf8("value"), parse(utf8_text("value")))
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    errors = F.when(is_object, document_errors(v)).otherwise(F.array(F.lit(NOT_JSON)))
    return recs.select("partition", "offset", errors.alias("errors")).select(
        "partition", "offset", (F.size("errors") == 0).alias("valid"), "errors"
    )


def movie_changes(movies: DataFrame) -> DataFrame:
    """Catalogue changes: a valid payload with an id sets that id; a null value deletes its key.

    Returns ``movie_id, deleted, title, releaseYear, timestamp, partition, offset``, from one pass
    over the records.
    """
    is_delete = F.col("value").isNull()
    changes = movies.where(
        (F.col("valid") & F.col("id").isNotNull()) | (is_delete & F.col("key").isNotNull())
    )
    return changes.select(
        F.when(is_delete, utf8_text("key")).otherwise(F.col("id")).alias("movie_id"),
        is_delete.alias("deleted"), "title", "releaseYear", "timestamp", "partition", "offset",
    )


def latest_movie_table(spark: SparkSession, base: str) -> DataFrame:
    """The current catalogue: per movie id the last change wins, a delete removes it.

    Copies of a record carry the same order and payload, so the last-write fold gives the same
    table with or without them; the topic is folded without a de-duplication shuffle.
    """
    changes = movie_changes(movie_records(spark, base, distinct=False))
    table = latest_by_key(
        changes, "movie_id", F.struct("timestamp", "partition", "offset"),
        ["title", "releaseYear", "partition", "offset"], F.col("deleted"),
    )
    return table.select(F.col("movie_id").alias("id"), "title", "releaseYear", "partition", "offset")


def rating_changes(ratings: DataFrame) -> DataFrame:
    """Ratings-table changes keyed by the exact record key: valid sets, null deletes."""
    keyed = ratings.where(F.col("key").isNotNull())
    return keyed.where(F.col("valid") | F.col("value").isNull()).select(
        utf8_text("key").alias("rkey"), F.col("value").isNull().alias("deleted"),
        "id", "rating", "timestamp", "partition", "offset",
    )


def latest_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Latest rating per exact record key; copies cannot change a last-write fold, so none are removed."""
    return latest_by_key(
        rating_changes(rating_records(spark, base, distinct=False)), "rkey",
        F.struct("timestamp", "partition", "offset"),
        ["id", "rating", "partition", "offset"], F.col("deleted"),
    )


def latest_rating_table(spark: SparkSession, base: str) -> DataFrame:
    """The latest rating per record key, as the global lookup table holds it."""
    return latest_ratings(spark, base).select(
        F.col("rkey").alias("key"), "id", "rating", "partition", "offset"
    )


def rekey_movies_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Movie records re-keyed by the id in their payload; deletes keep their key."""
    movies = movie_records(spark, base)
    is_delete = F.col("value").isNull()
    kept = movies.where((F.col("valid") & F.col("id").isNotNull()) | (is_delete & F.col("key").isNotNull()))
    new_key = F.when(is_delete, F.col("key")).otherwise(utf8_bytes("id"))
    return kept.select(new_key.alias("new_key"), "value", "timestamp", "partition", "offset")


def _versioned(spark: SparkSession, base: str) -> DataFrame:
    changes = movie_changes(movie_records(spark, base))
    ratings = rating_records(spark, base).where(F.col("key").isNotNull() & F.col("valid")).select(
        utf8_text("key").alias("movie_id"), "timestamp", "partition", "offset", "rating"
    )
    return versioned_join(
        changes, ratings, key="movie_id", time="timestamp",
        table_order=["partition", "offset"], stream_order=["partition", "offset"],
        payload=["title", "releaseYear"], deleted="deleted",
    )


def rated_movies_versioned_join(spark: SparkSession, base: str) -> DataFrame:
    """Each rating with the movie version current when it arrived; unmatched ratings drop."""
    joined = _versioned(spark, base).where(F.col("version").isNotNull())
    return joined.select(
        "partition", "offset", F.col("movie_id").alias("id"),
        F.col("version.title").alias("title"), F.col("version.releaseYear").alias("releaseYear"),
        F.col("rating").alias("ratedMovie"),
    )


def unmatched_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Ratings the versioned join loses, with why: no version yet, or the movie was deleted."""
    lost = _versioned(spark, base).where(F.col("version").isNull())
    reason = F.when(F.col("seen"), F.lit("deleted")).otherwise(F.lit("before_first"))
    return lost.select(
        "partition", "offset", F.col("movie_id").alias("key"), "rating", reason.alias("reason")
    )


def encode_rated_movies(spark: SparkSession, base: str) -> DataFrame:
    """Rated movies as output records: the id as UTF-8 key, the row as a JSON payload."""
    rated = rated_movies_versioned_join(spark, base)
    payload = encode_object("id", "title", "releaseYear", "ratedMovie")
    return rated.select("partition", "offset", utf8_bytes("id").alias("key"), utf8_bytes(payload).alias("value"))


def rated_movies_latest_join(spark: SparkSession, base: str) -> DataFrame:
    """Each valid movie record with the latest rating of the movie its payload names."""
    movies = movie_records(spark, base).where(F.col("valid") & F.col("id").isNotNull())
    table = latest_ratings(spark, base).select("rkey", F.col("rating").alias("ratedMovie"))
    joined = lookup_join(movies, table, F.col("id"), "rkey")
    return joined.select(
        utf8_text("key").alias("key"), "partition", "offset", "id", "title", "releaseYear", "ratedMovie"
    )


def rated_movie_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Every revision of the join of the catalogue with the latest ratings, as either of them changes.

    Records of both topics apply by time, movies first. A movie record that sets a rated movie, a
    rating of a movie in the catalogue, and a delete that ends a rated movie make a row each. Rows
    belong to the movie record that last set the movie, and ``revision`` numbers them.
    """
    movies_ = movie_changes(movie_records(spark, base)).withColumn("_rating", F.lit(False))
    ratings = rating_changes(rating_records(spark, base)).select(
        F.col("rkey").alias("movie_id"), "deleted", F.col("rating").alias("ratedMovie"), "timestamp", "partition", "offset",
        F.lit(True).alias("_rating"),
    )
    return _join_revisions(movies_.unionByName(ratings, allowMissingColumns=True))


def _join_revisions(changes: DataFrame) -> DataFrame:
    order = [F.col(c) for c in ("timestamp", "_rating", "partition", "offset")]
    is_rating, gone = F.col("_rating"), F.col("deleted")
    blocked = block_by_range(changes, ["movie_id"], order, "_piece")
    # Each change meets the state of the other table, and a delete also the row that it removes.
    met = running(blocked, ["movie_id"], order, [F.col("_piece")], [
        Running("_movie", "last", F.when(~is_rating, F.struct("deleted", "title", "releaseYear", "partition", "offset")), inclusive=False),
        Running("_rated", "last", F.when(is_rating, F.struct("deleted", "ratedMovie")), inclusive=False),
    ])
    there = lambda state: F.coalesce(~F.col(f"{state}.deleted"), F.lit(False))
    sets_movie = ~is_rating & ~gone
    revises = F.when(gone, there("_movie") & there("_rated")).when(is_rating, there("_movie")).otherwise(there("_rated"))
    of = lambda c: F.when(sets_movie, F.col(c)).otherwise(F.col(f"_movie.{c}")).alias(c)
    rows = met.where(revises).select(
        of("partition"), of("offset"), "timestamp", F.col("movie_id").alias("id"), of("title"), of("releaseYear"),
        F.when(gone, F.lit(None)).when(is_rating, F.col("ratedMovie")).otherwise(F.col("_rated.ratedMovie")).alias("ratedMovie"),
        "deleted", "_piece", F.struct(*order).alias("_order"),
    )
    numbered = running(rows, ["partition", "offset"], [F.col("_order")], [F.col("_piece")], [Running("revision", "count")])
    return numbered.select("partition", "offset", "revision", "timestamp", "id", "title", "releaseYear", "ratedMovie", "deleted")


def movie_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Number of ratings and average rating of every movie in the current catalogue.

    Every rating with the movie's id as its key counts, not only the latest one. Ratings are
    aggregated before the join, so a popular movie costs one row a task.
    """
    ratings = rating_records(spark, base).where(F.col("key").isNotNull() & F.col("valid") & F.col("rating").isNotNull())
    # Decimal sums are exact, so the mean doesn't depend on the order of ratings.
    total = F.sum(F.col("rating").cast("decimal(38,0)")).cast("double")
    means = ratings.groupBy(utf8_text("key").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), (total / F.count(F.lit(1))).alias("mean_rating")
    )
    return latest_movie_table(spark, base).join(means, "id", "left").select(
        "id", "title", "releaseYear", F.coalesce("n", F.lit(0).cast("long")).alias("n"), "mean_rating"
    )


# Cross-check SQL (DuckDB) restating what the jobs above return.
_MOVIES = sqlf.decoded("movie_log", MOVIE_FIELDS)
_RATINGS = sqlf.decoded("rating_log", RATING_FIELDS)
_KEY = sqlf.utf8_text("key")

DECODE_MOVIE_PAYLOADS_SQL = f"""
SELECT partition, "offset", {_KEY} AS key, id, title, releaseYear, valid FROM {_MOVIES}
"""

DECODE_RATING_PAYLOADS_SQL = f"""
SELECT partition, "offset", {_KEY} AS key, id, rating, valid FROM {_RATINGS}
"""

PAYLOAD_QUARANTINE_SQL = f"""
SELECT topic, partition, "offset", key, value, timestamp FROM {_MOVIES} WHERE valid = false
UNION ALL
SELECT topic, partition, "offset", key, value, timestamp FROM {_RATINGS} WHERE valid = false
"""

_DOC = "j"
VALIDATE_MOVIE_DOCUMENTS_SQL = f"""
SELECT partition, "offset", len(errors) = 0 AS valid, errors FROM (
  SELECT partition, "offset",
    CASE WHEN j IS NULL OR NOT json_valid(j) THEN ['not_json']
         WHEN json_type(j) <> 'OBJECT' THEN ['not_json']
         ELSE list_sort(list_filter([
           CASE WHEN json_type(j, '$.id') IS NULL THEN 'missing_id' END,
           CASE WHEN json_type(j, '$.id') <> 'VARCHAR' THEN 'id_type' END,
           CASE WHEN json_type(j, '$.title') <> 'VARCHAR' THEN 'title_type' END,
           CASE WHEN json_type(j, '$.releaseYear') <> 'VARCHAR' THEN 'releaseYear_type' END
         ], lambda x: x IS NOT NULL)) END AS errors
  FROM (SELECT partition, "offset",
               CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS j
        FROM (SELECT DISTINCT * FROM movie_log) WHERE value IS NOT NULL))
"""

_MOVIE_CHANGES = f"""(
  SELECT id AS movie_id, false AS deleted, title, releaseYear, timestamp, partition, "offset"
  FROM {_MOVIES} WHERE valid AND id IS NOT NULL
  UNION ALL
  SELECT {_KEY}, true, NULL, NULL, timestamp, partition, "offset"
  FROM {_MOVIES} WHERE value IS NULL AND key IS NOT NULL)"""

LATEST_MOVIE_TABLE_SQL = f"""
SELECT movie_id AS id, title, releaseYear, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id
                               ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM {_MOVIE_CHANGES}) WHERE rn = 1 AND NOT deleted
"""

_LATEST_RATINGS = f"""(
  SELECT rkey, id, rating, partition, "offset" FROM (
    SELECT {_KEY} AS rkey, value IS NULL AS deleted, id, rating, partition, "offset",
           row_number() OVER (PARTITION BY {_KEY}
                              ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
    FROM {_RATINGS} WHERE key IS NOT NULL AND (valid OR value IS NULL))
  WHERE rn = 1 AND NOT deleted)"""

LATEST_RATING_TABLE_SQL = f"""
SELECT rkey AS key, id, rating, partition, "offset" FROM {_LATEST_RATINGS}
"""

REKEY_MOVIES_BY_ID_SQL = f"""
SELECT encode(id) AS new_key, value, timestamp, partition, "offset" FROM {_MOVIES}
WHERE valid AND id IS NOT NULL
UNION ALL
SELECT key, value, timestamp, partition, "offset" FROM {_MOVIES}
WHERE value IS NULL AND key IS NOT NULL
"""

_ASOF = f"""(
  SELECT * FROM (
    SELECT *, last_value(CASE WHEN side = 0 THEN {{'deleted': deleted, 'title': title, 'releaseYear': releaseYear}} END
                         IGNORE NULLS) OVER w AS cur,
           sum(CASE WHEN side = 0 AND NOT deleted THEN 1 ELSE 0 END) OVER w AS sets
    FROM (
      SELECT movie_id, timestamp, 0 AS side, partition, "offset", deleted, title, releaseYear,
             NULL::BIGINT AS rating FROM {_MOVIE_CHANGES}
      UNION ALL
      SELECT {_KEY}, timestamp, 1, partition, "offset", NULL, NULL, NULL, rating
      FROM {_RATINGS} WHERE key IS NOT NULL AND valid)
    WINDOW w AS (PARTITION BY movie_id ORDER BY timestamp, side, partition, "offset"
                 ROWS UNBOUNDED PRECEDING))
  WHERE side = 1)"""

RATED_MOVIES_VERSIONED_JOIN_SQL = f"""
SELECT partition, "offset", movie_id AS id, cur.title AS title, cur.releaseYear AS releaseYear,
       rating AS ratedMovie
FROM {_ASOF} WHERE cur IS NOT NULL AND NOT cur.deleted
"""

UNMATCHED_RATINGS_SQL = f"""
SELECT partition, "offset", movie_id AS key, rating,
       CASE WHEN sets > 0 THEN 'deleted' ELSE 'before_first' END AS reason
FROM {_ASOF} WHERE cur IS NULL OR cur.deleted
"""

RATED_MOVIES_LATEST_JOIN_SQL = f"""
SELECT {_KEY} AS key, m.partition, m."offset", m.id, m.title, m.releaseYear, r.rating AS ratedMovie
FROM {_MOVIES} m JOIN {_LATEST_RATINGS} r ON m.id = r.rkey
WHERE m.valid AND m.id IS NOT NULL
"""

MOVIE_RATING_SUMMARY_SQL = f"""
SELECT m.id, m.title, m.releaseYear, count(r.rating) AS n, avg(r.rating) AS mean_rating
FROM ({LATEST_MOVIE_TABLE_SQL}) m
LEFT JOIN (SELECT {_KEY} AS rkey, rating FROM {_RATINGS} WHERE key IS NOT NULL AND valid) r ON m.id = r.rkey
GROUP BY m.id, m.title, m.releaseYear
"""
