"""Results of streaming jobs as keyed records of output topics.

A job that publishes writes a part ``records`` with every micro-batch, in the same commit as its
state: a retried batch replaces its own records, and readers see whole batches only. Every record has
an ``id`` that is the same whenever its batch runs again, so whoever forwards the log to a broker can
send a batch twice and let consumers drop ids that they know. ``place`` orders the records of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.streaming import delivery

RECORDS = "topic string, key binary, value binary, id string, place array<long>"
COUNTS_TOPIC, TOTALS_TOPIC, RATED_TOPIC = "wordcount-output-topic", "grouped-output-topic", "rated-movies-topic"


def to_records(rows: DataFrame, topic: str, key: Column, value: Column, place: Column) -> DataFrame:
    """One record of ``topic`` per row; ``key`` and ``value`` are bytes, ``place`` an array of longs."""
    name = F.concat_ws(":", F.array_join(place, "-"), F.hex(key))
    return rows.select(F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"), name.alias("id"), place.alias("place"))


def published(spark: SparkSession, out: str) -> DataFrame:
    """All records that a job's committed batches have published."""
    return delivery.read_batches(spark, out, "records", RECORDS)


def last_values(records: DataFrame) -> DataFrame:
    """What a reader holds who keeps the last record of every topic and key."""
    return records.groupBy("topic", "key").agg(F.max_by("value", "place").alias("value"))
