"""Jobs over lines typed into a keyed console producer: ``key,{json}`` per line.

The key is the text before the first comma, kept exactly (spaces, quotes, carriage returns); the
value is everything after it. Lines without a comma have no key and are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.json import decode_columns
from keyflow.operators.aggregates import latest_by_key
from keyflow.operators.windows import window_bounds, windowed_sum
from keyflow.plans import sql_fragments as sqlf
from keyflow.sources.tables import read_table

SEPARATOR = ","
METER_FIELDS = {"meterId": "int", "temperature": "int"}
WINDOW = "20 seconds"


def split_keyed_lines(lines: DataFrame, text: str = "line", sep: str = SEPARATOR) -> DataFrame:
    """Add key, value and valid: the line split at the first separator."""
    at = F.instr(F.col(text), sep)
    has = at > 0
    return lines.select(
        "*",
        F.when(has, F.substring_index(F.col(text), sep, 1)).alias("key"),
        F.when(has, F.expr(f"substr({text}, instr({text}, '{sep}') + {len(sep)})")).alias("value"),
        has.alias("valid"),
    )


def meter_line_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed meter lines as keyed records; lines without a comma are marked invalid."""
    lines = read_table(spark, base, "meter_lines")
    return split_keyed_lines(lines).select("file", "line_no", "key", "value", "valid")


def decode_meter_events(spark: SparkSession, base: str) -> DataFrame:
    """Meter id and temperature decoded from each keyed line's JSON value."""
    keyed = split_keyed_lines(read_table(spark, base, "meter_lines")).where("valid")
    keyed = keyed.select("file", "line_no", "key", "value")
    decoded = decode_columns(keyed, F.col("value"), METER_FIELDS)
    return decoded.select("file", "line_no", "key", "meterId", "temperature", "valid")


def meter_latest_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Per meter key, the temperature of its last valid line in (file, line_no) order."""
    ev = decode_meter_events(spark, base).where(F.col("valid") & F.col("temperature").isNotNull())
    return latest_by_key(
        ev, "key", F.struct("file", "line_no"), ["temperature", "meterId", "file", "line_no"], F.lit(False)
    ).select("key", "temperature", "meterId", "file", "line_no")


def meter_readings_by_window(spark: SparkSession, base: str) -> DataFrame:
    """Sum of temperatures per meter key and 20-second window of the time a line was sent.

    Lines without a known time don't count, and no line is late.
    """
    events = decode_meter_events(spark, base).where(F.col("valid") & F.col("temperature").isNotNull())
    times = read_table(spark, base, "meter_line_times").where("timestamp is not null").select("file", "line_no", "timestamp").distinct()
    start, end = window_bounds("timestamp", WINDOW)
    timed = events.join(times, ["file", "line_no"]).select("key", "temperature", start.alias("window_start"), end.alias("window_end"))
    return windowed_sum(timed, "key", "temperature")


# Cross-check SQL (DuckDB) restating what the jobs above return.
_SPLIT = """(SELECT file, line_no, line,
       CASE WHEN strpos(line, ',') > 0 THEN left(line, strpos(line, ',') - 1) END AS key,
       CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) END AS value,
       strpos(line, ',') > 0 AS valid
FROM meter_lines)"""

METER_LINE_INGEST_SQL = f"SELECT file, line_no, key, value, valid FROM {_SPLIT}"

_DECODED = f"""(SELECT file, line_no, key,
       CASE WHEN ok THEN {sqlf.json_int('j', '$.meterId')} END AS meterId,
       CASE WHEN ok THEN {sqlf.json_int('j', '$.temperature')} END AS temperature, ok AS valid
FROM (SELECT *, CASE WHEN j IS NULL THEN false ELSE {sqlf.json_object_ok('j', METER_FIELDS)} END AS ok
      FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM {_SPLIT} WHERE valid)))"""

DECODE_METER_EVENTS_SQL = f"SELECT * FROM {_DECODED}"

METER_LATEST_TEMPERATURE_SQL = f"""
SELECT key, temperature, meterId, file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY file DESC, line_no DESC) AS rn
  FROM {_DECODED} WHERE valid AND temperature IS NOT NULL) WHERE rn = 1
"""

METER_READINGS_BY_WINDOW_SQL = f"""
SELECT key, window_start, window_start + INTERVAL 20 SECOND AS window_end,
       CAST(sum(temperature) AS BIGINT) AS total, count(*) AS n
FROM (SELECT key, temperature,
             time_bucket(INTERVAL 20 SECOND, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start
      FROM {_DECODED} JOIN (SELECT DISTINCT * FROM meter_line_times) USING (file, line_no)
      WHERE valid AND temperature IS NOT NULL AND timestamp IS NOT NULL)
GROUP BY key, window_start
"""
