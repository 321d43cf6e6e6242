"""Word jobs over the text topics of ``line_log``.

Two tokenizers serve two different counts. The running word count (plain-text topic) folds case
and splits at runs of non-word characters; the transactional count (word-count topic) splits at
single spaces and restarts for every consumed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import decimal_text_bytes, is_utf8, utf8_bytes, utf8_text
from keyflow.functions.json import wrap_envelope, unwrap_envelope
from keyflow.functions.text import tokenize_spaces, tokenize_words
from keyflow.operators.scans import RangeBlocks, Running, running
from keyflow.operators.windows import window_bounds
from keyflow.plans import sql_fragments as sqlf
from keyflow.sources.tables import read_records

PLAIN_TOPIC = "plaintext-input"
TX_TOPIC = "wordcount-input"
FILE_TOPIC = "file-content"

# Records per transactional batch when a topic export is replayed: offsets [k*n, (k+1)*n) of every
# partition form batch k.
TX_BATCH_OFFSETS = 100


def plain_records(spark: SparkSession, base: str, columns=("key", "value", "timestamp")) -> DataFrame:
    return read_records(spark, base, "line_log", topic=PLAIN_TOPIC, columns=list(columns))


def word_occurrences(records: DataFrame) -> DataFrame:
    """One row per word occurrence: the record columns plus ``pos`` and ``word``."""
    words = tokenize_words(utf8_text("value"))
    return records.where(F.col("value").isNotNull()).select(
        "*", F.posexplode(words).alias("pos", "word")
    )


def word_count(records: DataFrame) -> DataFrame:
    """Occurrences per lower-cased word over all records.

    ``explode`` feeds a hash aggregate whose partial step counts per task before the shuffle, so
    the shuffle carries one row per distinct word per task however frequent a word is.
    """
    words = tokenize_words(utf8_text("value"))
    return (
        records.where(F.col("value").isNotNull())
        .select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def running_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative count of each word over the plain-text topic."""
    return word_count(plain_records(spark, base, ("value",)))


def word_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each plain-text record as its list of words; null for a null value."""
    recs = plain_records(spark, base, ("value",))
    return recs.select(
        "partition", "offset",
        F.when(F.col("value").isNotNull(), tokenize_words(utf8_text("value"))).alias("words"),
    )


def line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One keyed row per word occurrence of the plain-text topic."""
    occ = word_occurrences(plain_records(spark, base, ("key", "value")))
    return occ.select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"),
        utf8_text("key").alias("key"), "word",
    )


def word_count_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Every running total a word passes through, in (timestamp, partition, offset, pos) order.

    The count per word is an ordered scan; frequent words are split into event-time blocks so no
    task holds all occurrences of one word.
    """
    occ = word_occurrences(plain_records(spark, base, ("value", "timestamp")))
    occ = occ.select("partition", "offset", F.col("pos").cast("int").alias("pos"), "word", "timestamp")
    out = running(
        occ,
        keys=["word"],
        order=[F.col("timestamp"), F.col("partition"), F.col("offset"), F.col("pos")],
        blocks=RangeBlocks(),
        specs=[Running("n", "count")],
    )
    return out.select("partition", "offset", "pos", "word", "n")


def word_counts_per_window(spark: SparkSession, base: str, size: str = "20 seconds") -> DataFrame:
    """Occurrences per word and tumbling window of record time; late records count too."""
    occ = word_occurrences(plain_records(spark, base, ("value", "timestamp")))
    start, end = window_bounds("timestamp", size)
    return (
        occ.select(start.alias("window_start"), end.alias("window_end"), "word")
        .groupBy("window_start", "window_end", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def encode_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running word counts as output records: UTF-8 word keys, decimal text counts."""
    counts = running_word_count(spark, base)
    return counts.select(utf8_bytes("word").alias("key"), decimal_text_bytes("n").alias("value"))


def space_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Each transactional-topic record cut at single spaces."""
    recs = read_records(spark, base, "line_log", topic=TX_TOPIC, columns=["value"])
    return recs.select(
        "partition", "offset",
        F.when(F.col("value").isNotNull(), tokenize_spaces(utf8_text("value"))).alias("tokens"),
    )


def replay_batches(records: DataFrame, batch_offsets: int = TX_BATCH_OFFSETS) -> DataFrame:
    """Assign replayed records to consumption batches by offset range.

    Batch k holds offsets [k*n, (k+1)*n) of every partition, so batch ids rise with consumption in
    each partition and batches never overlap, as consecutive polls of a consumer.
    """
    return records.withColumn("batch_id", F.floor(F.col("offset") / F.lit(batch_offsets)).cast("long"))


def batch_word_count(batched: DataFrame) -> DataFrame:
    """Counts of space-separated tokens within each batch; nothing carries over."""
    return (
        batched.where(F.col("value").isNotNull())
        .select("batch_id", F.explode(tokenize_spaces(utf8_text("value"))).alias("word"))
        .groupBy("batch_id", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def batch_next_offsets(batched: DataFrame) -> DataFrame:
    """Per batch and partition, the position to commit with the batch: its last offset plus one."""
    return batched.groupBy("batch_id", "topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset")
    )


def tx_records(spark: SparkSession, base: str) -> DataFrame:
    return replay_batches(read_records(spark, base, "line_log", topic=TX_TOPIC, columns=["value"]))


def tx_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Per-batch token counts of the transactional topic replayed in offset-range batches."""
    return batch_word_count(tx_records(spark, base))


def tx_committed_offsets(spark: SparkSession, base: str) -> DataFrame:
    """The next positions committed with each batch of the transactional count."""
    return batch_next_offsets(tx_records(spark, base)).select(
        "batch_id", "topic", "partition", "next_offset"
    )


def wrap_schema_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Plain-text records wrapped in a schema-and-payload envelope."""
    recs = plain_records(spark, base, ("value",))
    return recs.select("partition", "offset", wrap_envelope(utf8_text("value")).alias("envelope"))


def unwrap_schema_envelope(spark: SparkSession, base: str) -> DataFrame:
    """File-sourced records unwrapped from their envelope to the plain line."""
    recs = read_records(spark, base, "line_log", topic=FILE_TOPIC, columns=["value"])
    broken = F.struct(F.lit(None).cast("string").alias("line"), F.lit(False).alias("valid"))
    u = (
        F.when(F.col("value").isNull(), F.lit(None))
        .when(~is_utf8("value"), broken)
        .otherwise(unwrap_envelope(utf8_text("value")))
    )
    return recs.select("partition", "offset", u.alias("u")).select(
        "partition", "offset", F.col("u.line").alias("line"), F.col("u.valid").alias("valid")
    )


# Cross-check SQL (DuckDB) restating what the jobs above return.
_PLAIN = f"""(SELECT DISTINCT topic, partition, "offset", key, value, timestamp
              FROM line_log WHERE topic = '{PLAIN_TOPIC}')"""
_TEXT = sqlf.utf8_text("value")

RUNNING_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({sqlf.words(_TEXT)}) AS word FROM {_PLAIN} WHERE value IS NOT NULL)
GROUP BY word
"""

WORD_LISTS_SQL = f"""
SELECT partition, "offset", CASE WHEN value IS NULL THEN NULL ELSE {sqlf.words(_TEXT)} END AS words
FROM {_PLAIN}
"""

LINE_TOKENS_SQL = f"""
SELECT partition, "offset", CAST(unnest(range(len(w))) AS INTEGER) AS pos, k AS key,
       unnest(w) AS word
FROM (SELECT partition, "offset", {sqlf.utf8_text("key")} AS k, {sqlf.words(_TEXT)} AS w
      FROM {_PLAIN} WHERE value IS NOT NULL)
"""

WORD_COUNT_CHANGELOG_SQL = f"""
SELECT partition, "offset", pos, word,
       row_number() OVER (PARTITION BY word ORDER BY timestamp, partition, "offset", pos) AS n
FROM (SELECT partition, "offset", timestamp, CAST(unnest(range(len(w))) AS INTEGER) AS pos,
             unnest(w) AS word
      FROM (SELECT partition, "offset", timestamp, {sqlf.words(_TEXT)} AS w
            FROM {_PLAIN} WHERE value IS NOT NULL))
"""

WORD_COUNTS_PER_WINDOW_SQL = f"""
SELECT time_bucket(INTERVAL 20 SECOND, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 20 SECOND, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 20 SECOND AS window_end,
       word, count(*) AS n
FROM (SELECT timestamp, unnest({sqlf.words(_TEXT)}) AS word FROM {_PLAIN} WHERE value IS NOT NULL)
GROUP BY ALL
"""

ENCODE_WORD_COUNTS_SQL = f"""
SELECT encode(word) AS key, encode(CAST(n AS VARCHAR)) AS value FROM ({RUNNING_WORD_COUNT_SQL})
"""

SPACE_TOKENS_SQL = f"""
SELECT partition, "offset",
       CASE WHEN value IS NULL THEN NULL
            ELSE list_filter(string_split({_TEXT}, ' '), lambda x: x <> '') END AS tokens
FROM (SELECT DISTINCT topic, partition, "offset", value FROM line_log WHERE topic = '{TX_TOPIC}')
"""

TX_WORD_COUNT_SQL = f"""
SELECT CAST(floor("offset" / {TX_BATCH_OFFSETS}) AS BIGINT) AS batch_id, word, count(*) AS n
FROM (SELECT "offset", unnest(list_filter(string_split({_TEXT}, ' '), lambda x: x <> '')) AS word
      FROM (SELECT DISTINCT topic, partition, "offset", value FROM line_log WHERE topic = '{TX_TOPIC}')
      WHERE value IS NOT NULL)
GROUP BY ALL
"""

TX_COMMITTED_OFFSETS_SQL = f"""
SELECT CAST(floor("offset" / {TX_BATCH_OFFSETS}) AS BIGINT) AS batch_id, topic, partition,
       max("offset") + 1 AS next_offset
FROM (SELECT DISTINCT topic, partition, "offset" FROM line_log WHERE topic = '{TX_TOPIC}')
GROUP BY ALL
"""


def publish_word_count_snapshot(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Publish the running word count as one committed snapshot and return what readers see.

    The snapshot goes to a new folder and is committed only after it is written whole, so a
    reader sees this run's totals or, if the run failed, the previous snapshot.
    """
    from keyflow.streaming import delivery

    target = root or delivery.run_folder(spark, "publish_word_count_snapshot")
    delivery.publish_snapshot(running_word_count(spark, base), target)
    return delivery.read_snapshot(spark, target)
