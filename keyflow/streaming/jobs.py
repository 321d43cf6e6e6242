"""Structured Streaming forms of the jobs, restartable from their checkpoints.

Each job has a ``start_*`` function that wires a streaming DataFrame to its sink and returns the
running query, and a ``*_result`` function that reads what the sink has committed. The named
queries at the end replay a table folder as a stream into a fresh run folder under
``spark.checkpoint.dir`` and return the committed result.

Jobs on topic records process each record once, whatever copies arrive later: they keep the ranges of
offsets read from every topic partition, committed with each batch's output
(:mod:`keyflow.streaming.offsets`). Jobs on change events keep their state in the checkpoint (use the
RocksDB state store provider on a cluster).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.codecs import be_long, long_be, utf8_bytes, utf8_text
from keyflow.functions.json import encode_object, settled
from keyflow.operators.changes import event_columns, in_namespace, with_token
from keyflow.operators.joins import versioned_join
from keyflow.operators.records import deliver_by_key
from keyflow.operators.scans import Running, offset_blocks, running
from keyflow.operators.windows import STREAM_TIME_BLOCK_OFFSETS, flag_late
from keyflow.plans import files, movies, words
from keyflow.sources.tables import read_table_stream
from keyflow.streaming import delivery, publishing
from keyflow.streaming.offsets import DEFAULT_TRIGGER, ranges_read, start_once


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def _changelog_sink(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        delivery.write_batch({"changes": batch}, out, batch_id)

    return write


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last committed upsert per key of a changelog written batch by batch."""
    last = F.max_by(F.struct(*values), F.col("batch_id"))
    return changes.groupBy(*keys).agg(last.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def add_to_totals(delta: DataFrame, key: str, value: str, schema: str, out: str, name: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Add one batch's sums to the totals in the kept table ``name``.

    Returns the new totals of the keys in ``delta``, with the total ``before`` the batch, and the rows
    to write of the table.
    """
    held = latest_per_key(delivery.kept_rows(delta.sparkSession, out, name, schema, batch_id), [key], [value])
    before = F.coalesce("before", F.lit(0)).cast(held.schema[value].dataType)
    changed = delta.join(held.withColumnRenamed(value, "before"), key, "left").select(
        key, (F.col(value) + before).cast(held.schema[value].dataType).alias(value), before.alias("before")
    )
    return changed, delivery.table_rows(changed.drop("before"), held, [key], batch_id)


def _total_records(totals: DataFrame, topic: str, key: str, value: str, batch_id: int) -> DataFrame:
    """New totals as records: the key as text, the total as an 8-byte big-endian integer."""
    place = F.array(F.lit(batch_id).cast("long"))
    return publishing.to_records(totals, topic, utf8_bytes(key), long_be(F.col(value).cast("long")), place)


# Running word count: the totals of each batch's words, written as upserts.

WORDS = "word string, n long"


def start_word_count(
    records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, topic: str | None = None
) -> StreamingQuery:
    """Keep a count per word; with ``topic``, every changed count is also published as a record."""

    def work(counts: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        changed, table = add_to_totals(counts, "word", "n", WORDS, out, "changes", batch_id)
        return {"changes": table} | ({"records": _total_records(changed, topic, "word", "n", batch_id)} if topic else {})

    return start_once(records.where(F.col("topic") == words.PLAIN_TOPIC), out, checkpoint, trigger, work, words.word_count)


def word_count_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(delivery.current_table(spark, out, "changes", WORDS), ["word"], ["n"])


# Running sum per device.

TOTALS = "device string, total decimal(38,0)"


def counted(records: DataFrame) -> DataFrame:
    keyed = records.where(F.col("key").isNotNull() & (F.octet_length("value") == 8))
    return keyed.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text("key").alias("device"), be_long("value").alias("value"),
    )


def device_sums(fresh: DataFrame) -> DataFrame:
    """Sum per device of one batch, as a decimal: only a final total has to fit a long."""
    return counted(fresh).groupBy("device").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))


def start_sensor_totals(
    records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, topic: str | None = None
) -> StreamingQuery:
    """Keep a total per device; with ``topic``, every changed total is also published as a record."""

    def work(sums: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        changed, table = add_to_totals(sums, "device", "total", TOTALS, out, "changes", batch_id)
        return {"changes": table} | ({"records": _total_records(changed, topic, "device", "total", batch_id)} if topic else {})

    return start_once(records, out, checkpoint, trigger, work, device_sums)


def sensor_totals_result(spark: SparkSession, out: str) -> DataFrame:
    totals = latest_per_key(delivery.current_table(spark, out, "changes", TOTALS), ["device"], ["total"])
    return totals.withColumn("total", F.col("total").cast("long"))


# Windowed sum with a lateness cut-off per topic partition.

SUMS = "device string, window_start timestamp, window_end timestamp, total decimal(38,0), n long"
#: Per topic partition the highest timestamp so far and the first offset that has it.
REACHED = "topic string, partition int, time timestamp, at long"


def start_windowed_sum(
    records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, size: str = "20 seconds"
) -> StreamingQuery:
    """Sum values per device and window, and drop records that arrive after their window closed.

    A record is dropped only if one with a lower offset in its partition has reached the end of its
    window, so a partition that runs ahead closes nothing in the others. In offset order this is
    the batch rule; in any other order a few more records count. Each batch commits its own sums,
    which are added up on reading, and one row per partition with the time reached.
    """

    def fold(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        before = delivery.read_previous(batch.sparkSession, out, "reached", REACHED, batch_id)
        closed = (F.col("window_end") <= F.col("time")) & (F.col("at") < F.col("offset"))
        kept = flag_late(batch, size).where(~F.col("late")).join(before, ["topic", "partition"], "left")
        sums = kept.where(~F.coalesce(closed, F.lit(False))).groupBy("device", "window_start", "window_end").agg(
            F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.count(F.lit(1)).alias("n")
        )
        times = before.union(batch.select("topic", "partition", "timestamp", "offset"))
        first = F.max_by(F.struct("time", "at"), F.struct("time", -F.col("at")))
        reached = times.groupBy("topic", "partition").agg(first.alias("r")).select("topic", "partition", "r.*")
        return {"sums": sums, "reached": reached}

    return start_once(records, out, checkpoint, trigger, fold, counted)


def windowed_sum_result(spark: SparkSession, out: str) -> DataFrame:
    """The committed sums of all batches, added up per device and window."""
    return delivery.read_batches(spark, out, "sums", SUMS).groupBy("device", "window_start", "window_end").agg(
        F.sum("total").cast("long").alias("total"), F.sum("n").alias("n")
    )


# Current state of the movie collection, folded in streaming state.

STATE_COLS = ["op", "full_doc_null", "t", "i", "token", "id", "title", "releaseYear"]


def typed_changes(events: DataFrame) -> DataFrame:
    """Valid change events of a stream as typed columns (redeliveries still present)."""
    parsed = settled(with_token(events)).where(F.col("token").isNotNull())
    cols = event_columns(F.col("doc"), F.col("event"))
    return parsed.select("token", "event", *[c.alias(n) for n, c in cols.items()])


def start_change_current(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the last event of every document in streaming state and publish changed documents.

    A ``max_by`` aggregate over (t, i, token) per document key runs in update mode: each
    micro-batch emits the documents whose last event changed, deletes included, as upserts of
    the target keyed by document key. An older event arriving after a newer one loses the
    comparison inside the aggregate, and a redelivery changes nothing, so the target equals the
    batch fold whatever the batching. Each batch writes only the documents it touched.
    """
    changes = in_namespace(typed_changes(events), "test", "movies").where(F.col("doc_key").isNotNull())
    last = F.max_by(F.struct(*STATE_COLS), F.struct("t", "i", "token"))
    folded = changes.groupBy("doc_key").agg(last.alias("s")).select(
        "doc_key", *[F.col(f"s.{c}").alias(c) for c in STATE_COLS]
    )
    return _start(folded.writeStream.outputMode("update").foreachBatch(_changelog_sink(out)), checkpoint, trigger)


def change_current_result(spark: SparkSession, out: str) -> DataFrame:
    """The target table: per document its last committed upsert, deleted documents left out."""
    schema = (
        "doc_key string, op string, full_doc_null boolean, t long, i long, token string, "
        "id string, title string, releaseYear string"
    )
    latest = latest_per_key(delivery.read_batches(spark, out, "changes", schema), ["doc_key"], STATE_COLS)
    exists = ~F.coalesce(F.col("op") == "delete", F.lit(False)) & ~F.col("full_doc_null")
    return latest.where(exists).select("doc_key", "id", "title", "releaseYear", "t", "i")


# Change-feed ingestion into the destination topic.

def start_change_feed_ingest(
    events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
    db: str = "test", coll: str = "movies", prefix: str = "",
) -> StreamingQuery:
    """Route the watched collection's events to its topic folder, batch by batch.

    Cap the batch size on the source (``maxOffsetsPerTrigger`` for Kafka, ``maxFilesPerTrigger``
    for files); the checkpoint is the saved read position. Tokens are de-duplicated in streaming
    state, so a redelivery in a later batch is not written twice, and each batch's new events are
    written in (t, i) order and committed. Unparsable rows go to :func:`start_change_quarantine`.
    """
    from keyflow.operators.changes import destination

    kept = in_namespace(typed_changes(events), db, coll).dropDuplicates(["token"])
    rows = kept.select(destination(F.col("db"), F.col("coll"), prefix).alias("topic"), "token", "t", "i", "event")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.repartitionByRange("t", "i").sortWithinPartitions("t", "i")
        delivery.write_batch({"events": ordered}, out, batch_id)

    return _start(rows.writeStream.foreachBatch(ingest), checkpoint, trigger)


def start_change_quarantine(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy the rows of a change stream that are not events to a quarantine folder, exactly once."""
    bad = settled(with_token(events)).where(F.col("token").isNull()).select("event")
    return _start(bad.writeStream.format("parquet").option("path", out), checkpoint, trigger)


# De-duplication of change events within a ten-minute event-time watermark.

def start_dedupe_changes(
    events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, delay: str = "10 minutes"
) -> StreamingQuery:
    ev = typed_changes(events).where(F.col("t").isNotNull()).withColumn("event_time", F.timestamp_seconds("t"))
    kept = ev.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["token"])
    sink = kept.select("token", "op", "doc_key", "t", "i").writeStream.format("parquet").option("path", out)
    return _start(sink, checkpoint, trigger)


# Text files arriving in a folder.

def start_text_file_ingest(files_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    lines = files.file_lines(files_stream)
    return _start(lines.writeStream.format("parquet").option("path", out), checkpoint, trigger)


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Text files of a folder as a stream of (path, body); each file is read once, whole."""
    raw = spark.readStream.format("text").option("wholetext", True).load(folder)
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


# Exactly-once archive of decoded readings.

ARCHIVED = "partition int, offset long, timestamp timestamp, device string, temperature long"


def start_sensor_archive(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    def decode(fresh: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"records": fresh.select(
            "partition", "offset", "timestamp", utf8_text("key").alias("device"), be_long("value").alias("temperature")
        )}

    return start_once(records, out, checkpoint, trigger, decode)


def archive_result(spark: SparkSession, out: str) -> DataFrame:
    """The archived readings of all committed batches."""
    return delivery.read_batches(spark, out, "records", ARCHIVED).drop("batch_id")


# Named readers with their own positions.

def start_reader(records: DataFrame, reader: str, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """One named reader: its checkpoint is its saved position, its folder its output."""
    def read(fresh: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"records": fresh.select("partition", "offset")}

    return start_once(records, f"{out}/reader={reader}", f"{checkpoint}/{reader}", trigger, read)


def reader_result(spark: SparkSession, reader: str, out: str) -> DataFrame:
    """What the named reader has received: ``reader``, ``partition`` and ``offset``."""
    read = delivery.read_batches(spark, f"{out}/reader={reader}", "records", "partition int, offset long")
    return read.select(F.lit(reader).alias("reader"), "partition", "offset")


# Delivery of each device's readings to one of several consumers.

DELIVERED = "device string, seq long, partition int, offset long, temperature long"


def start_device_consumer(
    records: DataFrame, consumer: int, consumers: int, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Hand one of ``consumers`` the readings of its devices, numbered per device in log order.

    Consumers share out the topic's partitions, so a consumer reads only its own ones, and a device,
    whose records lie in one partition, always keeps its consumer. A device's numbers go on across
    micro-batches: its count so far is committed with each batch. Records without a key are skipped.
    Rows are written by device and number; a busy device fills several files, and no task alone.
    """
    out = f"{out}/consumer={consumer}"

    def deliver(fresh: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        rows = fresh.where(F.col("key").isNotNull()).select(
            utf8_text("key").alias("device"), "partition", "offset", be_long("value").alias("temperature")
        )
        counts = rows.groupBy("device").agg(F.count(F.lit(1)).alias("n"))
        changed, table = add_to_totals(counts, "device", "n", "device string, n long", out, "counts", batch_id)
        blocks = offset_blocks("partition", "offset", STREAM_TIME_BLOCK_OFFSETS)
        numbered = running(rows, ["device"], [F.col("partition"), F.col("offset")], blocks, [Running("_place", "count")])
        placed = numbered.join(changed.select("device", "before"), "device").select(
            "device", (F.col("before") + F.col("_place")).alias("seq"), "partition", "offset", "temperature"
        )
        return {"deliveries": deliver_by_key(placed, "device", ["seq"]), "counts": table}

    own = records.where(F.pmod("partition", F.lit(consumers)) == consumer)
    return start_once(own, out, f"{checkpoint}/{consumer}", trigger, deliver)


def deliveries(spark: SparkSession, consumer: int, out: str, after_batch: int = -1) -> DataFrame:
    """What a consumer was handed, with the ``batch_id``; ``after_batch`` is the last one it has handled."""
    rows = delivery.read_batches(spark, f"{out}/consumer={consumer}", "deliveries", DELIVERED)
    return rows.where(F.col("batch_id") > after_batch).select(F.lit(consumer).alias("consumer"), *rows.columns)


# Every record of any topics passed on once, with the ranges of offsets read.

def start_record_archive(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass records on unchanged, each once; :func:`offsets.ranges_read` tells what was read."""
    return start_once(records, out, checkpoint, trigger, lambda fresh, batch_id: {"records": fresh})


# Transactional word count: counts and positions of a batch in one commit.

def start_tx_word_count(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    def publish(fresh: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        batched = fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
        return {"counts": words.batch_word_count(batched).drop("batch_id"), "offsets": words.batch_next_offsets(batched).drop("batch_id")}

    return start_once(records.where(F.col("topic") == words.TX_TOPIC), out, checkpoint, trigger, publish)


# Joins of a stream with a table that changes keep current.

PLACE = ["movie_id", "timestamp", "partition", "offset"]
#: A time before every record's.
BEGINNING = "0001-01-01 00:00:00"


def _latest_rows(changes: DataFrame) -> DataFrame:
    """The last change per id, deletes included."""
    last = F.max_by(F.struct(*changes.columns), F.struct("timestamp", "partition", "offset"))
    return changes.groupBy("movie_id").agg(last.alias("last")).select("last.*")


def both_sides(changes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Table changes and arriving rows in one DataFrame: ``PLACE``, ``change`` and ``arrival``."""
    fields = lambda df: F.struct(*[c for c in df.columns if c not in PLACE])
    return changes.select(*PLACE, fields(changes).alias("change")).unionByName(
        arrivals.select(*PLACE, fields(arrivals).alias("arrival")), allowMissingColumns=True
    )


def join_kept_table(both: DataFrame, out: str, name: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Join one batch's arrivals with the table that its changes keep current in part ``name``.

    Returns the arrivals with the ``version`` they met, and the rows to write of the table. Changes
    also hold ``deleted``. An arrival meets the table as it stands at its time: the last change before
    it in the batch, else the row kept from earlier batches. A change that is older than the kept row
    is ignored. The scan within a batch is split, so an id may have any number of rows.
    """
    order = F.struct("timestamp", "partition", "offset")
    new = both.where("change is not null").select(*PLACE, "change.*")
    rows = both.where("arrival is not null").select(*PLACE, "arrival.*")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new.schema)
    kept = delivery.kept_rows(both.sparkSession, out, name, schema, batch_id).select(*new.columns)
    current = _latest_rows(kept.join(both.select("movie_id").distinct(), "movie_id", "left_semi"))
    newer = new.join(current.select("movie_id", order.alias("held")), "movie_id", "left").where(
        F.col("held").isNull() | (order > F.col("held"))
    )
    table = newer.select(*new.columns).union(
        current.withColumn("timestamp", F.lit(BEGINNING).cast("timestamp")).select(*new.columns)
    )
    ties, fields = ["partition", "offset"], [c for c in new.columns if c not in (*PLACE, "deleted")]
    joined = versioned_join(table, rows, "movie_id", "timestamp", ties, ties, fields, "deleted")
    changed = _latest_rows(new if batch_id % delivery.WHOLE_EVERY else new.union(kept))
    return joined.where(F.col("version").isNotNull()), changed


def two_streams(table_stream: DataFrame, row_stream: DataFrame) -> DataFrame:
    """Records of two topics as one stream; ``of_table`` tells them apart."""
    return table_stream.withColumn("of_table", F.lit(True)).unionByName(row_stream.withColumn("of_table", F.lit(False)))


RATED = "partition int, offset long, id string, title string, releaseYear string, ratedMovie long"


def joined_result(spark: SparkSession, out: str, schema: str = RATED) -> DataFrame:
    """The joined rows of all committed batches."""
    return delivery.read_batches(spark, out, "joined", schema).drop("batch_id")


def rated_movies(joined: DataFrame) -> DataFrame:
    """Ratings joined with their movie version, as the batch join returns them."""
    return joined.select(
        "partition", "offset", F.col("movie_id").alias("id"), F.col("version.title").alias("title"),
        F.col("version.releaseYear").alias("releaseYear"), F.col("rating").alias("ratedMovie"),
    )


def movies_and_ratings(records: DataFrame) -> DataFrame:
    """New records of :func:`two_streams` decoded as catalogue changes and arriving ratings."""
    changes = movies.movie_changes(movies.decode_payloads(records.where("of_table"), movies.MOVIE_FIELDS))
    ratings = movies.decode_payloads(records.where("not of_table"), movies.RATING_FIELDS)
    return both_sides(changes, ratings.where(F.col("key").isNotNull() & F.col("valid")).select(
        utf8_text("key").alias("movie_id"), "timestamp", "partition", "offset", "rating"
    ))


def start_versioned_join(
    movie_stream: DataFrame, rating_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
    topic: str | None = None,
) -> StreamingQuery:
    """Join ratings on arrival with the current movie of their key.

    Equals the batch join when micro-batches arrive in event-time order. With ``topic``, every rated
    movie is also published as a record: its id, and the row as JSON.
    """

    def join(both: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        joined, table = join_kept_table(both, out, "table", batch_id)
        place = F.array(F.unix_micros("timestamp"), F.col("partition").cast("long"), "offset")
        row = encode_object(
            F.col("movie_id").alias("id"), F.col("version.title").alias("title"),
            F.col("version.releaseYear").alias("releaseYear"), F.col("rating").alias("ratedMovie"),
        )
        records = publishing.to_records(joined, topic or "", utf8_bytes("movie_id"), utf8_bytes(row), place)
        return {"joined": rated_movies(joined), "table": table} | ({"records": records} if topic else {})

    return start_once(two_streams(movie_stream, rating_stream), out, checkpoint, trigger, join, movies_and_ratings)


def start_latest_join(
    movie_stream: DataFrame, rating_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Join movie records on arrival with the latest rating of the id their payload names."""
    result = [
        "key", "partition", "offset", F.col("movie_id").alias("id"), "title", "releaseYear",
        F.col("version.rating").alias("ratedMovie"),
    ]

    def decode(records: DataFrame) -> DataFrame:
        changes = movies.rating_changes(movies.decode_payloads(records.where("of_table"), movies.RATING_FIELDS))
        arrivals = movies.decode_payloads(records.where("not of_table"), movies.MOVIE_FIELDS)
        return both_sides(
            changes.select(F.col("rkey").alias("movie_id"), "timestamp", "partition", "offset", "deleted", "rating"),
            arrivals.where(F.col("valid") & F.col("id").isNotNull()).select(
                F.col("id").alias("movie_id"), "timestamp", "partition", "offset", utf8_text("key").alias("key"), "title", "releaseYear"
            ),
        )

    def join(both: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        joined, table = join_kept_table(both, out, "table", batch_id)
        return {"joined": joined.select(*result), "table": table}

    return start_once(two_streams(rating_stream, movie_stream), out, checkpoint, trigger, join, decode)


# Named queries: replay a table folder as a stream and return what was committed.

def _run(spark: SparkSession, job: str, start) -> str:
    run = delivery.run_folder(spark, job)
    q = start(f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    return f"{run}/out"


def stream_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Running word count computed as a stream, totals read from the committed changelog."""
    out = _run(spark, "stream_word_count", lambda o, c: start_word_count(read_table_stream(spark, base, "line_log"), o, c))
    return word_count_result(spark, out)


def stream_sensor_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running sum per device as a stream of upserts; the last total per device."""
    out = _run(spark, "stream_sensor_totals", lambda o, c: start_sensor_totals(read_table_stream(spark, base, "readings"), o, c))
    return sensor_totals_result(spark, out)


def stream_windowed_sum(spark: SparkSession, base: str) -> DataFrame:
    """Windowed sum per device, with the time each partition has reached as the lateness cut-off."""
    out = _run(spark, "stream_windowed_sum", lambda o, c: start_windowed_sum(read_table_stream(spark, base, "readings"), o, c))
    return windowed_sum_result(spark, out)


def stream_change_current(spark: SparkSession, base: str) -> DataFrame:
    """The movie collection kept current by streaming its change events as upserts and deletes."""
    out = _run(spark, "stream_change_current", lambda o, c: start_change_current(read_table_stream(spark, base, "change_events"), o, c))
    return change_current_result(spark, out)


def stream_change_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The watched collection's events ingested as a stream, read back from the committed topic."""
    out = _run(spark, "stream_change_feed_ingest", lambda o, c: start_change_feed_ingest(read_table_stream(spark, base, "change_events"), o, c))
    return delivery.read_batches(spark, out, "events", "topic string").drop("batch_id")


def stream_dedupe_changes(spark: SparkSession, base: str) -> DataFrame:
    """Change events with redeliveries dropped inside a ten-minute watermark."""
    out = _run(spark, "stream_dedupe_changes", lambda o, c: start_dedupe_changes(read_table_stream(spark, base, "change_events"), o, c))
    return spark.read.parquet(out)


def stream_text_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Lines of text files ingested as a file stream, each exactly once."""
    out = _run(spark, "stream_text_file_ingest", lambda o, c: start_text_file_ingest(read_table_stream(spark, base, "text_files"), o, c))
    return spark.read.parquet(out)


def exactly_once_sensor_archive(spark: SparkSession, base: str) -> DataFrame:
    """Decoded readings archived exactly once, read back from the committed batches."""
    out = _run(spark, "exactly_once_sensor_archive", lambda o, c: start_sensor_archive(read_table_stream(spark, base, "readings"), o, c))
    return archive_result(spark, out)


READERS = ("alerts", "archive")


def resumable_readers(spark: SparkSession, base: str) -> DataFrame:
    """Two named readers, each consuming the whole topic from its own saved position."""
    run = delivery.run_folder(spark, "resumable_readers")
    for name in READERS:
        start_reader(read_table_stream(spark, base, "readings"), name, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    alerts, archive = (reader_result(spark, name, f"{run}/out") for name in READERS)
    return alerts.unionByName(archive)


CONSUMERS = 3


def stream_device_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Each device's readings delivered to one of three consumers, numbered in log order."""
    run = delivery.run_folder(spark, "stream_device_delivery")
    parts = []
    for consumer in range(CONSUMERS):
        readings = read_table_stream(spark, base, "readings")
        start_device_consumer(readings, consumer, CONSUMERS, f"{run}/out", f"{run}/checkpoint").awaitTermination()
        parts.append(deliveries(spark, consumer, f"{run}/out").drop("batch_id"))
    return reduce(DataFrame.unionByName, parts)


def stream_offset_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The unbroken ranges of offsets read from every partition of the four topics, with repeated rows."""
    logs = [read_table_stream(spark, base, name) for name in ("readings", "line_log", "movie_log", "rating_log")]
    out = _run(spark, "stream_offset_ledger", lambda o, c: start_record_archive(reduce(DataFrame.unionByName, logs), o, c))
    return ranges_read(spark, out)


def stream_publish_results(spark: SparkSession, base: str) -> DataFrame:
    """Word counts, device totals and rated movies published as records; the last one of every key."""
    lines, readings, movie_log, rating_log = (
        read_table_stream(spark, base, name) for name in ("line_log", "readings", "movie_log", "rating_log")
    )
    outs = [
        _run(spark, "publish_words", lambda o, c: start_word_count(lines, o, c, topic=publishing.COUNTS_TOPIC)),
        _run(spark, "publish_totals", lambda o, c: start_sensor_totals(readings, o, c, topic=publishing.TOTALS_TOPIC)),
        _run(spark, "publish_rated", lambda o, c: start_versioned_join(movie_log, rating_log, o, c, topic=publishing.RATED_TOPIC)),
    ]
    return publishing.last_values(reduce(DataFrame.unionByName, [publishing.published(spark, out) for out in outs]))


def stream_tx_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Transactional word count as a stream: committed per-batch counts."""
    out = _run(spark, "stream_tx_word_count", lambda o, c: start_tx_word_count(read_table_stream(spark, base, "line_log"), o, c))
    return delivery.read_batches(spark, out, "counts", "word string, n long").select("batch_id", "word", "n")


def stream_versioned_join(spark: SparkSession, base: str) -> DataFrame:
    """The versioned rating-to-movie join run on both topics as streams."""
    out = _run(
        spark, "stream_versioned_join",
        lambda o, c: start_versioned_join(read_table_stream(spark, base, "movie_log"), read_table_stream(spark, base, "rating_log"), o, c),
    )
    return joined_result(spark, out)


def stream_latest_join(spark: SparkSession, base: str) -> DataFrame:
    """Movie records joined on arrival with the ratings table as it stands then."""
    out = _run(
        spark, "stream_latest_join",
        lambda o, c: start_latest_join(read_table_stream(spark, base, "movie_log"), read_table_stream(spark, base, "rating_log"), o, c),
    )
    return joined_result(spark, out, f"key string, {RATED}")
