"""Jobs over the temperature topic: device keys and 8-byte big-endian readings.

A record counts for sums and windows when its key is not null and its value has exactly 8 bytes.
Devices are the key bytes decoded as UTF-8 and compared exactly, so ``device-7``, ``device-7 ``
and ``Device-7`` are three devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import be_long, byte_length, is_utf8, long_be, utf8_bytes, utf8_text
from keyflow.operators.aggregates import running_changelog, sum_by_key
from keyflow.operators.records import (
    deliver_by_key,
    distinct_records,
    drop_null_records as keep_keyed,
    from_positions,
    next_offsets as offsets_after,
)
from keyflow.operators.scans import Running, offset_blocks, running, time_blocks
from keyflow.operators.windows import flag_late, windowed_sum
from keyflow.plans import sql_fragments as sqlf
from keyflow.sources.tables import read_records, read_table

TOPIC_TABLES = ("readings", "line_log", "movie_log", "rating_log")
WINDOW = "20 seconds"
# Offsets per block of per-device ordered scans.
DEVICE_BLOCK_OFFSETS = 1 << 16
# Byte limit of a topic, as configured; the broker default elsewhere is 512.
TOPIC_BYTE_LIMIT = 64_000


def decode_readings(records: DataFrame) -> DataFrame:
    """Device name and temperature of each record, with the decoding verdict."""
    length = F.octet_length("value")
    return records.select(
        "partition", "offset", "timestamp",
        utf8_text("key").alias("device"),
        be_long("value").alias("temperature"),
        F.when(F.col("value").isNotNull(), length == 8).alias("valid"),
    )


def counted_readings(spark: SparkSession, base: str) -> DataFrame:
    """Records that count for sums and windows: a key and an 8-byte value."""
    recs = read_records(spark, base, "readings", columns=["key", "value", "timestamp"])
    return recs.where(F.col("key").isNotNull() & (F.octet_length("value") == 8)).select(
        "topic", "partition", "offset", "timestamp",
        utf8_text("key").alias("device"),
        be_long("value").alias("value"),
    )


def decode_sensor_records(spark: SparkSession, base: str) -> DataFrame:
    """Decoded device readings; ``valid`` is false for values that are not 8 bytes."""
    return decode_readings(read_records(spark, base, "readings"))


def drop_null_records(spark: SparkSession, base: str) -> DataFrame:
    """Temperature records with both a key and a value, bytes unchanged."""
    recs = read_records(spark, base, "readings", columns=["key", "value"])
    return keep_keyed(recs).select("partition", "offset", "key", "value")


def encode_sensor_records(spark: SparkSession, base: str) -> DataFrame:
    """Decoded readings encoded back into wire bytes, plus the value as decimal text."""
    recs = read_records(spark, base, "readings", columns=["key", "value"])
    ok = recs.where(F.col("key").isNotNull() & is_utf8("key") & (F.octet_length("value") == 8))
    dec = ok.select("partition", "offset", utf8_text("key").alias("device"), be_long("value").alias("t"))
    return dec.select(
        "partition", "offset",
        utf8_bytes("device").alias("key"),
        long_be("t").alias("value"),
        F.col("t").cast("string").alias("text_value"),
    )


def sensor_running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative temperature sum per device over the whole topic."""
    return sum_by_key(counted_readings(spark, base), "device", "value")


#: Seconds of a device's readings that one task puts in order of time.
DEVICE_BLOCK_SECONDS = 3600


def device_health_report(spark: SparkSession, base: str) -> DataFrame:
    """Per device: records, unreadable values, range and mean of temperatures, and its longest silence.

    A silence lies between two neighbouring timestamps of a device, whatever the values; of equally
    long ones the earliest counts. Records without a key belong to no device.
    """
    records = read_records(spark, base, "readings").where(F.col("key").isNotNull()).select(
        utf8_text("key").alias("device"), "timestamp", "partition", "offset", be_long("value").alias("value"),
        (F.octet_length("value") != 8).alias("unreadable"),
    )
    timed = running(
        records, ["device"], [F.col("timestamp"), F.col("partition"), F.col("offset")],
        time_blocks("timestamp", DEVICE_BLOCK_SECONDS), [Running("next_time", "next", F.col("timestamp"))],
    )
    length = F.unix_micros("next_time") - F.unix_micros("timestamp")
    silence = F.when(length > 0, F.struct(length.alias("length"), -F.unix_micros("timestamp")))
    mean = F.sum(F.col("value").cast("decimal(38,0)")).cast("double") / F.count("value")
    report = timed.groupBy("device").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("unreadable").alias("unreadable"),
        F.min("value").alias("min_temperature"), F.max("value").alias("max_temperature"),
        F.when(F.count("value") > 0, mean).alias("mean_temperature"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.max_by(F.struct("timestamp", "next_time"), silence).alias("silence"),
    )
    return report.select(
        "*", F.col("silence.timestamp").alias("silent_from"), F.col("silence.next_time").alias("silent_to")
    ).drop("silence")


def room_temperature_by_minute(spark: SparkSession, base: str) -> DataFrame:
    """Mean of all devices' latest temperatures at the end of every minute that has a reading.

    A reading changes the room's sum by its difference from the device's previous one, so the sums of
    these changes per minute, added up over time, give the room without a row per device and minute.
    """
    timed = running(
        counted_readings(spark, base), ["device"], [F.col("timestamp"), F.col("partition"), F.col("offset")],
        time_blocks("timestamp", DEVICE_BLOCK_SECONDS), [Running("previous", "last", F.col("value"), inclusive=False)],
    )
    change = F.col("value").cast("decimal(38,0)") - F.coalesce("previous", F.lit(0)).cast("decimal(38,0)")
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 60) * 60)
    minutes = timed.groupBy(minute.alias("minute")).agg(
        F.sum(change).cast("decimal(38,0)").alias("change"), F.count_if(F.col("previous").isNull()).alias("new_devices")
    )
    room = running(
        minutes.withColumn("room", F.lit(0)), ["room"], [F.col("minute")], time_blocks("minute", 86400 * 30),
        [Running("total", "sum", F.col("change")), Running("devices", "sum", F.col("new_devices"))],
    )
    return room.select("minute", "devices", (F.col("total").cast("double") / F.col("devices")).alias("mean_temperature"))


def sensor_sum_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Every running total of a device, in (partition, offset) order."""
    out = running_changelog(
        counted_readings(spark, base),
        keys=["device"],
        order=[F.col("partition"), F.col("offset")],
        blocks=offset_blocks("partition", "offset", DEVICE_BLOCK_OFFSETS),
        value=F.col("value"),
    )
    return out.select("partition", "offset", "device", "value", "total")


def windowed_readings(spark: SparkSession, base: str) -> DataFrame:
    """Counted readings with their window and the no-grace late verdict."""
    return flag_late(counted_readings(spark, base), WINDOW)


def sensor_windowed_sum(spark: SparkSession, base: str) -> DataFrame:
    """Sum per device and 20-second window of the records that arrived before it closed."""
    kept = windowed_readings(spark, base).where(~F.col("late"))
    return windowed_sum(kept, "device", "value").select(
        "device", "window_start", "window_end", "total", "n"
    )


def sensor_late_readings(spark: SparkSession, base: str) -> DataFrame:
    """The counted records the windowed sum drops, with the stream time that closed them."""
    late = windowed_readings(spark, base).where(F.col("late"))
    return late.select(
        "partition", "offset", "device", "timestamp", "window_start", "window_end", "stream_time"
    )


def sensor_window_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Every total a device-window passes through, over kept records in (partition, offset) order."""
    kept = windowed_readings(spark, base).where(~F.col("late"))
    out = running_changelog(
        kept,
        keys=["device", "window_start"],
        order=[F.col("partition"), F.col("offset")],
        blocks=offset_blocks("partition", "offset", DEVICE_BLOCK_OFFSETS),
        value=F.col("value"),
    )
    return out.select("partition", "offset", "device", "window_start", "window_end", "total")


def device_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Keyed records numbered 1, 2, ... per device in (partition, offset) order."""
    recs = read_records(spark, base, "readings", columns=["key", "value"])
    dev = recs.where(F.col("key").isNotNull()).select(
        "topic", "partition", "offset",
        utf8_text("key").alias("device"),
        be_long("value").alias("temperature"),
    )
    return running(
        dev,
        keys=["device"],
        order=[F.col("partition"), F.col("offset")],
        blocks=offset_blocks("partition", "offset", DEVICE_BLOCK_OFFSETS),
        specs=[Running("seq", "count")],
    ).select("device", "seq", "partition", "offset", "temperature")


def device_ordered_readings(spark: SparkSession, base: str) -> DataFrame:
    """Each device's readings numbered in log order, laid out for one consumer per device.

    A device's readings are consecutive in the output, in log order, so its consumer reads them
    from start to end; neither the numbering nor the layout brings a busy device to one task.
    """
    return deliver_by_key(device_sequence(spark, base), "device", ["seq"])


def device_partition_map(spark: SparkSession, base: str) -> DataFrame:
    """Which topic partitions hold each device's records, with counts and offset range."""
    recs = read_records(spark, base, "readings", columns=["key"])
    dev = recs.where(F.col("key").isNotNull()).select(
        utf8_text("key").alias("device"), "partition", "offset"
    )
    return dev.groupBy("device").agg(
        F.array_sort(F.collect_set("partition")).alias("partitions"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def format_records(records: DataFrame) -> DataFrame:
    """Console lines ``topic:partition:offset: key=K value=V`` for long-valued records."""
    key = F.coalesce(utf8_text("key"), F.lit("null"))
    value = F.coalesce(be_long("value").cast("string"), F.lit("null"))
    line = F.format_string("%s:%d:%d: key=%s value=%s", "topic", "partition", "offset", key, value)
    return records.select("partition", "offset", line.alias("line"))


def record_console_format(spark: SparkSession, base: str) -> DataFrame:
    """Temperature records rendered as console-consumer lines; other value lengths skipped."""
    recs = read_records(spark, base, "readings", columns=["key", "value"])
    printable = recs.where(F.col("value").isNull() | (F.octet_length("value") == 8))
    return format_records(printable)


def read_records_from_position(spark: SparkSession, base: str, positions: dict[int, int] | None = None) -> DataFrame:
    """Temperature records from a saved start offset per partition."""
    df = from_positions(read_table(spark, base, "readings"), positions or {})
    return distinct_records(df).select("key", "value", "topic", "partition", "offset", "timestamp")


def all_topic_records(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Distinct records of the four topic exports together."""
    parts = [read_records(spark, base, t, columns=columns) for t in TOPIC_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def next_offsets(spark: SparkSession, base: str) -> DataFrame:
    """The position a consumer commits after reading every record of each topic partition."""
    return offsets_after(all_topic_records(spark, base, ["topic"]))


def record_size_check(spark: SparkSession, base: str, limit: int = TOPIC_BYTE_LIMIT) -> DataFrame:
    """Byte size of every record of the four topics and whether the topic limit accepts it."""
    recs = [
        read_table(spark, base, t).select(
            "topic", "partition", "offset", (byte_length("key") + byte_length("value")).alias("size")
        ).distinct()
        for t in TOPIC_TABLES
    ]
    out = recs[0]
    for r in recs[1:]:
        out = out.unionByName(r)
    return out.select(
        "topic", "partition", "offset", "size", (F.col("size") <= F.lit(limit)).alias("accepted")
    )



# Cross-check SQL (DuckDB) restating what the jobs above return.
_READ = "(SELECT DISTINCT * FROM readings)"
_DEVICE = sqlf.utf8_text("key")
_TEMP = sqlf.be_long("value")
_COUNTED = f"""(SELECT topic, partition, "offset", timestamp, {_DEVICE} AS device, {_TEMP} AS value
               FROM {_READ} WHERE key IS NOT NULL AND octet_length(value) = 8)"""
_BUCKET = "time_bucket(INTERVAL 20 SECOND, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00')"
_WINDOWED = f"""(SELECT *, window_start <= stream_time - INTERVAL 20 SECOND AS late FROM (
    SELECT *, {_BUCKET} AS window_start, {_BUCKET} + INTERVAL 20 SECOND AS window_end,
           max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM {_COUNTED}))"""

DECODE_SENSOR_RECORDS_SQL = f"""
SELECT partition, "offset", timestamp, {_DEVICE} AS device, {_TEMP} AS temperature,
       CASE WHEN value IS NULL THEN NULL ELSE octet_length(value) = 8 END AS valid
FROM {_READ}
"""

DROP_NULL_RECORDS_SQL = f"""
SELECT partition, "offset", key, value FROM {_READ} WHERE key IS NOT NULL AND value IS NOT NULL
"""

ENCODE_SENSOR_RECORDS_SQL = f"""
SELECT partition, "offset", key, value, CAST({_TEMP} AS VARCHAR) AS text_value
FROM {_READ}
WHERE key IS NOT NULL AND try(decode(key)) IS NOT NULL AND octet_length(value) = 8
"""

SENSOR_RUNNING_SUM_SQL = f"""
SELECT device, CAST(sum(value) AS BIGINT) AS total FROM {_COUNTED} GROUP BY device
"""

DEVICE_HEALTH_REPORT_SQL = f"""
WITH records AS (SELECT {_DEVICE} AS device, timestamp, {_TEMP} AS temperature, octet_length(value) <> 8 AS bad
                 FROM {_READ} WHERE key IS NOT NULL),
times AS (SELECT device, timestamp, lead(timestamp) OVER (PARTITION BY device ORDER BY timestamp) AS next_time
          FROM (SELECT DISTINCT device, timestamp FROM records)),
silences AS (SELECT device, timestamp AS silent_from, next_time AS silent_to FROM times WHERE next_time IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY device ORDER BY next_time - timestamp DESC, timestamp) = 1)
SELECT device, count(*) AS records, count(*) FILTER (bad) AS unreadable, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
       min(timestamp) AS first_time, max(timestamp) AS last_time,
       any_value(silent_from) AS silent_from, any_value(silent_to) AS silent_to
FROM records LEFT JOIN silences USING (device) GROUP BY device
"""

ROOM_TEMPERATURE_BY_MINUTE_SQL = f"""
WITH latest AS (SELECT device, timestamp, arg_max(value, (partition, "offset")) AS value FROM {_COUNTED} GROUP BY device, timestamp),
ends AS (SELECT minute, device FROM (SELECT DISTINCT date_trunc('minute', timestamp) AS minute FROM latest),
                                    (SELECT DISTINCT device FROM latest))
SELECT minute, count(*) AS devices, avg(value) AS mean_temperature
FROM (SELECT *, minute + INTERVAL 59999999 MICROSECOND AS last FROM ends) e
ASOF JOIN latest l ON e.device = l.device AND e.last >= l.timestamp
GROUP BY minute
"""

SENSOR_SUM_CHANGELOG_SQL = f"""
SELECT partition, "offset", device, value,
       CAST(sum(value) OVER (PARTITION BY device ORDER BY partition, "offset"
                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM {_COUNTED}
"""

SENSOR_WINDOWED_SUM_SQL = f"""
SELECT device, window_start, window_end, CAST(sum(value) AS BIGINT) AS total, count(*) AS n
FROM {_WINDOWED} WHERE NOT coalesce(late, false) GROUP BY ALL
"""

SENSOR_LATE_READINGS_SQL = f"""
SELECT partition, "offset", device, timestamp, window_start, window_end, stream_time
FROM {_WINDOWED} WHERE late
"""

SENSOR_WINDOW_CHANGELOG_SQL = f"""
SELECT partition, "offset", device, window_start, window_end,
       CAST(sum(value) OVER (PARTITION BY device, window_start ORDER BY partition, "offset"
                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM {_WINDOWED} WHERE NOT coalesce(late, false)
"""

DEVICE_ORDERED_READINGS_SQL = f"""
SELECT device, row_number() OVER (PARTITION BY device ORDER BY partition, "offset") AS seq,
       partition, "offset", temperature
FROM (SELECT partition, "offset", {_DEVICE} AS device, {_TEMP} AS temperature
      FROM {_READ} WHERE key IS NOT NULL)
"""

DEVICE_PARTITION_MAP_SQL = f"""
SELECT device, list_sort(list(DISTINCT partition)) AS partitions, count(*) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM (SELECT partition, "offset", {_DEVICE} AS device FROM {_READ} WHERE key IS NOT NULL)
GROUP BY device
"""

RECORD_CONSOLE_FORMAT_SQL = f"""
SELECT partition, "offset",
       topic || ':' || partition || ':' || "offset" || ': key=' || coalesce({_DEVICE}, 'null')
       || ' value=' || coalesce(CAST({_TEMP} AS VARCHAR), 'null') AS line
FROM {_READ} WHERE value IS NULL OR octet_length(value) = 8
"""

READ_RECORDS_FROM_POSITION_SQL = f"""
SELECT key, value, topic, partition, "offset", timestamp FROM {_READ}
"""

_ALL_IDS = " UNION ALL ".join(
    f'(SELECT DISTINCT topic, partition, "offset" FROM {t})' for t in TOPIC_TABLES
)

NEXT_OFFSETS_SQL = f"""
SELECT topic, partition, max("offset") + 1 AS next_offset, count(*) AS records
FROM ({_ALL_IDS}) GROUP BY topic, partition
"""

_SIZES = " UNION ALL ".join(
    f"""(SELECT DISTINCT topic, partition, "offset",
                CAST(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) AS BIGINT) AS size
         FROM {t})"""
    for t in TOPIC_TABLES
)

RECORD_SIZE_CHECK_SQL = f"""
SELECT topic, partition, "offset", size, size <= {TOPIC_BYTE_LIMIT} AS accepted FROM ({_SIZES})
"""

SENSOR_ARCHIVE_SQL = f"""
SELECT partition, "offset", timestamp, {_DEVICE} AS device, {_TEMP} AS temperature FROM {_READ}
"""

# Every distinct record once for each of the two named readers.
READERS_SQL = """
SELECT reader, partition, "offset"
FROM (SELECT DISTINCT topic, partition, "offset" FROM readings)
CROSS JOIN (VALUES ('alerts'), ('archive')) AS names(reader)
"""
