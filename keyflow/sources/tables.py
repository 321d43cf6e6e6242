"""Readers for topic exports and other tables kept as parquet.

Every reader takes the folder holding the tables and a table name, so the same jobs run on a
local folder or on a cluster's shared storage. Streams read the same files with an explicit
schema; Spark's Kafka source yields the same envelope columns, so jobs do not depend on the
transport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.records import distinct_records, from_positions

ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
)

SCHEMAS = {
    "readings": ENVELOPE_SCHEMA,
    "line_log": ENVELOPE_SCHEMA,
    "movie_log": ENVELOPE_SCHEMA,
    "rating_log": ENVELOPE_SCHEMA,
    "change_events": "event string",
    "meter_lines": "file string, line_no long, line string",
    "meter_line_times": "file string, line_no long, timestamp timestamp",
    "array_files": "path string, body string",
    "text_files": "path string, body string",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table as a batch DataFrame."""
    return spark.read.parquet(table_path(base, name))


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table kept as a single file.

    The stream source lists directories; for one file, a glob that matches exactly that file
    (its last character in brackets) makes Spark list the parent folder and pick the file.
    """
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_table_stream(
    spark: SparkSession, base: str, name: str, max_files: int | None = None
) -> DataFrame:
    """A table as a stream of its files, with the declared schema (never inferred)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(table_path(base, name)))


def read_stream_folder(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """A folder of parquet files as a stream; files added later are picked up once each."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_records(
    spark: SparkSession,
    base: str,
    name: str,
    topic: str | None = None,
    columns: list[str] | None = None,
    positions: dict[int, int] | None = None,
) -> DataFrame:
    """Distinct records of a topic export.

    ``topic`` and ``positions`` become scan predicates; ``columns`` prunes the scan before the
    de-duplication, so large unused payloads are never shuffled.
    """
    df = read_table(spark, base, name)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    if positions:
        df = from_positions(df, positions)
    return distinct_records(df, columns)


# Events per micro-batch of a change-feed source, as its connector is configured.
CHANGE_BATCH_EVENTS = 1000


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "earliest",
    max_records_per_batch: int | None = None,
) -> DataFrame:
    """A topic read through Spark's Kafka source, for deployments that have its connector.

    Gives the same envelope columns as the exports; ``isolation.level`` is set so only committed
    transactional records are read. ``max_records_per_batch`` caps a micro-batch, e.g.
    :data:`CHANGE_BATCH_EVENTS` for a change feed.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("kafka.isolation.level", "read_committed")
    )
    if max_records_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", max_records_per_batch)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")
