"""Join of late ratings with the movie version that was current when they were given.

Neither side waits in order: a rating may arrive before or after the movie records of its time. The job
keeps, committed with every micro-batch:

* ``reached``: per topic partition the highest timestamp so far. A record that is :data:`WAIT` or more
  behind an earlier one of its partition is too late; it goes to the part ``late`` and is not joined.
* ``versions``: changes of the catalogue. Replaced and deleted versions stay until no rating that is
  still welcome can need them, and are left out when the table is next written whole.
* ``held``: ratings so recent that a movie record before them may still come.

A rating is joined for good once every movie partition has passed it by :data:`WAIT`, so published rows
are never revised. A partition that falls silent holds ratings back; whoever reads the result in the
meantime joins the held ratings with the versions known so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.codecs import utf8_text
from keyflow.operators.joins import versioned_join
from keyflow.operators.scans import Running, offset_blocks, running
from keyflow.operators.windows import STREAM_TIME_BLOCK_OFFSETS
from keyflow.plans import movies
from keyflow.sources.tables import read_table_stream
from keyflow.streaming import delivery
from keyflow.streaming.jobs import BEGINNING, joined_result, rated_movies, two_streams
from keyflow.streaming.offsets import start_once

WAIT = "10 minutes"
#: Partitions of either topic. Nothing is final before a record of each has been read.
PARTITIONS = 3

REACHED = "of_table boolean, topic string, partition int, time timestamp, at long"
VERSIONS = "movie_id string, deleted boolean, title string, releaseYear string, timestamp timestamp, partition int, offset long"
RATINGS = "movie_id string, timestamp timestamp, partition int, offset long, rating long"
ENVELOPE = ["topic", "partition", "offset", "key", "value", "timestamp"]


def _decode(records: DataFrame) -> DataFrame:
    """New records of both topics with their payload's fields and the time reached before them."""
    timed = running(
        records, ["topic", "partition"], [F.col("offset")], offset_blocks("partition", "offset", STREAM_TIME_BLOCK_OFFSETS),
        [Running("reached", "max", F.col("timestamp"), inclusive=False)],
    )
    return movies.decode_payloads(timed.where("of_table"), movies.MOVIE_FIELDS).unionByName(
        movies.decode_payloads(timed.where("not of_table"), movies.RATING_FIELDS), allowMissingColumns=True
    )


def _passed(reached: DataFrame, of_table: bool, partitions: int) -> str:
    """The time before which no record of one topic is welcome any more."""
    heard, least = reached.where(F.col("of_table") == of_table).agg(
        F.count(F.lit(1)), (F.min("time") - F.expr(f"INTERVAL {WAIT}")).cast("string")
    ).first()
    return least if heard >= partitions else BEGINNING


def needed_versions(versions: DataFrame, since: str) -> DataFrame:
    """The versions that a rating given after ``since`` can meet."""
    after = F.col("timestamp") > F.lit(since).cast("timestamp")
    last = F.max_by(F.struct(*versions.columns), F.struct("timestamp", "partition", "offset"))
    current = versions.where(~after).groupBy("movie_id").agg(last.alias("v")).select("v.*").where(~F.col("deleted"))
    return versions.where(after).unionByName(current)


def _match(versions: DataFrame, ratings: DataFrame) -> DataFrame:
    ties = ["partition", "offset"]
    wanted = versions.join(ratings.select("movie_id").distinct(), "movie_id", "left_semi")
    joined = versioned_join(wanted, ratings, "movie_id", "timestamp", ties, ties, ["title", "releaseYear"], "deleted")
    return rated_movies(joined.where(F.col("version").isNotNull()))


def start_late_rating_join(
    movie_stream: DataFrame, rating_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
    partitions: int = PARTITIONS,
) -> StreamingQuery:
    """Join ratings with the movie version of their own time, whichever of both arrives first.

    Each topic partition is read in offset order; micro-batches, restarts and the order in which
    partitions and topics arrive don't change the result.
    """

    def join(records: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        spark = records.sparkSession
        before = delivery.read_previous(spark, out, "reached", REACHED, batch_id)
        times = before.unionByName(records.select("of_table", "topic", "partition", F.col("timestamp").alias("time"), F.col("offset").alias("at")))
        first = F.max_by(F.struct("time", "at"), F.struct("time", -F.col("at")))
        reached = times.groupBy("of_table", "topic", "partition").agg(first.alias("r")).select("of_table", "topic", "partition", "r.*")
        movies_passed, ratings_passed = (_passed(reached, side, partitions) for side in (True, False))

        earlier = F.when(F.col("at") < F.col("offset"), F.col("time"))
        behind = F.greatest("reached", earlier) >= F.col("timestamp") + F.expr(f"INTERVAL {WAIT}")
        # One row per topic partition: records needn't be shuffled to meet it.
        judged = records.join(F.broadcast(before.drop("of_table")), ["topic", "partition"], "left").withColumn("late", F.coalesce(behind, F.lit(False)))
        welcome = judged.where(~F.col("late"))

        new = movies.movie_changes(welcome.where("of_table"))
        kept = delivery.kept_rows(spark, out, "versions", VERSIONS, batch_id).drop("batch_id")
        versions = kept.unionByName(new)
        ratings = delivery.read_previous(spark, out, "held", RATINGS, batch_id).unionByName(
            welcome.where(~F.col("of_table") & F.col("key").isNotNull() & F.col("valid")).select(
                utf8_text("key").alias("movie_id"), "timestamp", "partition", "offset", "rating"
            )
        )
        final = F.col("timestamp") <= F.lit(movies_passed).cast("timestamp")
        whole = batch_id % delivery.WHOLE_EVERY == 0
        return {
            "joined": _match(versions, ratings.where(final)),
            "held": ratings.where(~final),
            "versions": needed_versions(versions, min(movies_passed, ratings_passed)) if whole else new,
            "late": judged.where("late").select(*ENVELOPE),
            "reached": reached,
        }

    return start_once(two_streams(movie_stream, rating_stream), out, checkpoint, trigger, join, _decode)


def late_rating_result(spark: SparkSession, out: str) -> DataFrame:
    """All rated movies: those joined for good, and the held ratings with the versions known so far."""
    last = delivery.last_committed(spark, out)
    held = delivery.read_previous(spark, out, "held", RATINGS, 0 if last is None else last + 1)
    versions = delivery.current_table(spark, out, "versions", VERSIONS).drop("batch_id")
    return joined_result(spark, out).unionByName(_match(versions, held))


def too_late(spark: SparkSession, out: str) -> DataFrame:
    """The records of both topics that came too late to be joined."""
    return delivery.read_batches(spark, out, "late", "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")


def stream_late_rating_join(spark: SparkSession, base: str) -> DataFrame:
    """Ratings up to ten minutes late, joined as a stream with the movie version of their own time."""
    run = delivery.run_folder(spark, "stream_late_rating_join")
    logs = [read_table_stream(spark, base, name) for name in ("movie_log", "rating_log")]
    start_late_rating_join(*logs, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return late_rating_result(spark, f"{run}/out")


def _on_time(table: str) -> str:
    return f"""SELECT * EXCLUDE (reached) FROM (
    SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM {table})
  WHERE reached IS NULL OR reached < timestamp + INTERVAL {WAIT}"""


# Cross-check SQL (DuckDB): the batch join over the records that are not too late.
LATE_RATING_JOIN_SQL = f"""
WITH welcome_movies AS ({_on_time("movie_log")}), welcome_ratings AS ({_on_time("rating_log")})
{movies.RATED_MOVIES_VERSIONED_JOIN_SQL.replace("movie_log", "welcome_movies").replace("rating_log", "welcome_ratings")}
"""
