"""Physical-plan properties that matter at scale: pushdown, pruning, split scans, no cross joins."""

from __future__ import annotations

import re

import pytest

from keyflow.plans import changes, movies, sensors, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_reaches_the_scan_and_columns_are_pruned(spark, sf001):
    plan = _plan(words.running_word_count(spark, sf001))
    assert "EqualTo(topic,plaintext-input)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "key" not in read and "timestamp" not in read


def test_word_count_aggregates_map_side(spark, sf001):
    plan = _plan(words.running_word_count(spark, sf001))
    assert plan.count("HashAggregate") >= 4  # partial and final for the distinct and the count


@pytest.mark.parametrize(
    "job",
    [sensors.sensor_sum_changelog, sensors.sensor_late_readings, words.word_count_changelog, movies.rated_movies_versioned_join],
    ids=lambda j: j.__name__,
)
def test_ordered_scans_partition_by_key_and_block(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    row_windows = [line for line in windows if "_tot" not in line]
    assert row_windows
    for line in row_windows:
        # Windows over rows are partitioned by key and block; only the carry window, over the
        # small table of block totals, is partitioned by key alone.
        keys = re.search(r"\], \[([^\]]*)\], \[", line)
        assert keys and "_blk" in keys.group(1), line


@pytest.mark.parametrize(
    "job",
    [movies.rated_movies_latest_join, changes.change_update_lookup, changes.cdc_rated_movies],
    ids=lambda j: j.__name__,
)
def test_no_cartesian_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
