"""Jobs over whole files: JSON array loads for the movie and rating topics, and text files.

A JSON array file is loaded whole or rejected whole: every element must decode. Validation is a
higher-order ``forall`` over the parsed array, so accepting or rejecting a file needs no shuffle.
Text files become one record per line, lines ending at ``\\n``, ``\\r\\n`` or a lone ``\\r``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json import decode_columns, object_ok, parse, settled, wrap_envelope
from keyflow.operators.aggregates import latest_by_key
from keyflow.plans.movies import MOVIE_FIELDS, RATING_FIELDS
from keyflow.sources.tables import read_table

BOM = "﻿"
MOVIE_FILES = "/movies-"
RATING_FILES = "/ratings-"
# A line ends at CRLF, LF or a lone CR; CRLF is tried first so it counts once.
LINE_END = "\r\n|\r|\n"


# A JSON object without objects inside. Braces in strings don't count.
FLAT_OBJECT = r'\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}'


def _elements(body: Column) -> Column:
    """The texts of an array's elements; null when ``body`` isn't an array of flat objects.

    Splitting the text keeps every parsed value small, as one parsed value can't hold a large file.
    """
    text = F.when(body.startswith(BOM), F.substring(body, 2, 1 << 30)).otherwise(body)
    found = F.regexp_extract_all(text, F.lit(FLAT_OBJECT), F.lit(0))
    frame = F.regexp_replace(F.regexp_replace(text, FLAT_OBJECT, "x"), r"[ \t\r\n]+", "")
    expected = F.concat(F.lit("["), F.array_join(F.array_repeat(F.lit("x"), F.size(found)), ","), F.lit("]"))
    return F.when(frame == expected, found)


def load_array_files(files: DataFrame, fields: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """(one row per element of each valid file, the rejected files).

    Elements carry ``path``, ``pos`` and the decoded ``fields``.
    """
    texts = settled(files.select("path", _elements(F.col("body")).alias("_texts")))
    parsed = settled(texts.select("path", "_texts", F.transform("_texts", parse).alias("_docs")))
    sound = F.forall("_docs", lambda doc: object_ok(doc, fields))
    checked = settled(parsed.select("path", "_texts", F.coalesce(sound, F.lit(False)).alias("_ok")))
    rejected = checked.where(~F.col("_ok")).select("path")
    rows = checked.where("_ok").select("path", F.posexplode("_texts").alias("pos", "_text"))
    return decode_columns(rows, F.col("_text"), fields).select("path", "pos", *fields), rejected


def movie_load_from_files(spark: SparkSession, base: str) -> DataFrame:
    """Movie elements of valid movie array files, keyed by their id."""
    files = read_table(spark, base, "array_files").where(F.col("path").contains(MOVIE_FILES))
    loaded, _ = load_array_files(files, MOVIE_FIELDS)
    return loaded.select("path", "pos", F.col("id").alias("key"), "id", "title", "releaseYear")


def rating_load_from_files(spark: SparkSession, base: str) -> DataFrame:
    """Rating elements of valid rating array files, quoted ratings coerced, keyed by id."""
    files = read_table(spark, base, "array_files").where(F.col("path").contains(RATING_FILES))
    loaded, _ = load_array_files(files, RATING_FIELDS)
    return loaded.select("path", "pos", F.col("id").alias("key"), "id", "rating")


def rated_movies_from_files(spark: SparkSession, base: str) -> DataFrame:
    """Each rating of the rating files with the movie that the movie files hold for its id.

    Of movies with the same id, the last in (path, position) order counts.
    """
    catalogue = latest_by_key(
        movie_load_from_files(spark, base).where("id is not null"), "id", F.struct("path", "pos"), ["title", "releaseYear"], F.lit(False)
    )
    return rating_load_from_files(spark, base).join(catalogue, "id").select(
        "path", "pos", "id", "title", "releaseYear", F.col("rating").alias("ratedMovie")
    )


def rejected_array_files(spark: SparkSession, base: str) -> DataFrame:
    """Array files of either kind that were rejected whole."""
    files = read_table(spark, base, "array_files")
    _, bad_m = load_array_files(files.where(F.col("path").contains(MOVIE_FILES)), MOVIE_FIELDS)
    _, bad_r = load_array_files(files.where(F.col("path").contains(RATING_FILES)), RATING_FIELDS)
    return bad_m.unionByName(bad_r)


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file body: ``path``, ``line_no`` (1-based) and ``line``.

    A final line without terminator counts; a trailing terminator adds no empty line.
    """
    parts = F.split(F.col("body"), LINE_END, -1)
    n = F.size(parts)
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, n - 1)).otherwise(parts)
    return files.select("path", F.posexplode(lines).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def text_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Each text-file line as a null-keyed record wrapped in a schema envelope."""
    lines = file_lines(read_table(spark, base, "text_files"))
    return lines.select("path", "line_no", "line", wrap_envelope(F.col("line")).alias("value"))


# Cross-check SQL (DuckDB) restating what the text job returns.
TEXT_FILE_LINES_SQL = """
SELECT path, CAST(line_no AS BIGINT) AS line_no, line FROM (
  SELECT path, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line, len(parts) AS n,
         parts[len(parts)] AS last_part
  FROM (SELECT path, regexp_split_to_array(body, '\\r\\n|\\r|\\n') AS parts FROM text_files))
WHERE NOT (line_no = n AND last_part = '')
"""
