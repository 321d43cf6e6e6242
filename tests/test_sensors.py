"""Temperature-topic jobs against their cross-check SQL, the late-data example and codec edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyflow.functions.codecs import be_long, long_be
from keyflow.operators.records import record_sizes
from keyflow.operators.windows import flag_late
from keyflow.plans import sensors
from conftest import assert_same, duck

CASES = [
    (sensors.decode_sensor_records, sensors.DECODE_SENSOR_RECORDS_SQL),
    (sensors.drop_null_records, sensors.DROP_NULL_RECORDS_SQL),
    (sensors.encode_sensor_records, sensors.ENCODE_SENSOR_RECORDS_SQL),
    (sensors.sensor_running_sum, sensors.SENSOR_RUNNING_SUM_SQL),
    (sensors.sensor_sum_changelog, sensors.SENSOR_SUM_CHANGELOG_SQL),
    (sensors.sensor_windowed_sum, sensors.SENSOR_WINDOWED_SUM_SQL),
    (sensors.sensor_late_readings, sensors.SENSOR_LATE_READINGS_SQL),
    (sensors.sensor_window_changelog, sensors.SENSOR_WINDOW_CHANGELOG_SQL),
    (sensors.device_ordered_readings, sensors.DEVICE_ORDERED_READINGS_SQL),
    (sensors.device_partition_map, sensors.DEVICE_PARTITION_MAP_SQL),
    (sensors.record_console_format, sensors.RECORD_CONSOLE_FORMAT_SQL),
    (sensors.read_records_from_position, sensors.READ_RECORDS_FROM_POSITION_SQL),
    (sensors.next_offsets, sensors.NEXT_OFFSETS_SQL),
    (sensors.record_size_check, sensors.RECORD_SIZE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


T0 = dt.datetime(2024, 1, 1)


def _late_example(spark):
    rows = [
        (0, "a", 1, 1), (1, "a", 19, 2), (2, "a", 5, 4), (3, "b", 20, 8),
        (4, "a", 18, 16), (5, "a", 39, 32), (6, "a", 17, 64),
    ]
    data = [("t", 0, o, T0 + dt.timedelta(seconds=s), k, v) for o, k, s, v in rows]
    return spark.createDataFrame(
        data, "topic string, partition int, offset long, timestamp timestamp, device string, value long"
    )


def test_no_grace_rule_on_the_seven_row_example(spark):
    flagged = flag_late(_late_example(spark), "20 seconds", block_offsets=2)
    late = sorted(r.offset for r in flagged.where("late").collect())
    assert late == [4, 6]
    sums = {
        (r.device, r.window_start.second): r.total
        for r in flagged.where("not late").groupBy("device", "window_start").agg(F.sum("value").alias("total")).collect()
    }
    assert sums == {("a", 0): 7, ("a", 20): 32, ("b", 20): 8}


def test_split_scan_equals_single_window(spark, sf001):
    counted = sensors.counted_readings(spark, sf001)
    a = flag_late(counted, "20 seconds", block_offsets=7).select("partition", "offset", "stream_time")
    b = flag_late(counted, "20 seconds", block_offsets=1 << 30).select("partition", "offset", "stream_time")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_long_codec_edges(spark):
    df = spark.createDataFrame([(-12,), (2**63 - 1,), (-(2**63),), (0,)], "v long")
    rows = df.select("v", long_be("v").alias("b")).select("v", "b", be_long("b").alias("back")).collect()
    for r in rows:
        assert len(r.b) == 8 and r.back == r.v
    assert bytes(rows[0].b).hex().upper() == "FFFFFFFFFFFFFFF4"
    short = spark.createDataFrame([(bytearray(b"\x00\x01\x02"),), (None,)], "b binary")
    assert [r.t for r in short.select(be_long("b").alias("t")).collect()] == [None, None]


def test_size_limit_boundary(spark):
    df = spark.createDataFrame(
        [(bytearray(b"k" * 12), bytearray(b"v" * 500), "t", 0, 0), (None, bytearray(b"v" * 513), "t", 0, 1)],
        "key binary, value binary, topic string, partition int, offset long",
    )
    got = {r.offset: (r.size, r.accepted) for r in record_sizes(df, 512).collect()}
    assert got == {0: (512, True), 1: (513, False)}


def test_overflow_raises(spark):
    big = spark.createDataFrame([("d", 2**63 - 1), ("d", 1)], "device string, value long")
    from keyflow.operators.aggregates import sum_by_key

    with pytest.raises(Exception):
        sum_by_key(big, "device", "value").collect()


def test_device_health_report(spark, data_dir):
    assert_same(sensors.device_health_report(spark, data_dir), duck(data_dir), sensors.DEVICE_HEALTH_REPORT_SQL)


def test_room_temperature_by_minute(spark, data_dir):
    assert_same(sensors.room_temperature_by_minute(spark, data_dir), duck(data_dir), sensors.ROOM_TEMPERATURE_BY_MINUTE_SQL)
