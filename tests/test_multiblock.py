"""Split ordered scans on the largest tables, where keys span many blocks, against cross-check SQL."""

from __future__ import annotations

import os

import pytest

from keyflow.plans import changes, movies, sensors, words
from conftest import assert_same, duck

CASES = [
    (movies.rated_movies_versioned_join, movies.RATED_MOVIES_VERSIONED_JOIN_SQL),
    (movies.unmatched_ratings, movies.UNMATCHED_RATINGS_SQL),
    (changes.cdc_rated_movies, changes.CDC_RATED_MOVIES_SQL),
    (words.word_count_changelog, words.WORD_COUNT_CHANGELOG_SQL),
    (sensors.sensor_sum_changelog, sensors.SENSOR_SUM_CHANGELOG_SQL),
    (sensors.sensor_late_readings, sensors.SENSOR_LATE_READINGS_SQL),
    (sensors.sensor_window_changelog, sensors.SENSOR_WINDOW_CHANGELOG_SQL),
    (sensors.device_ordered_readings, sensors.DEVICE_ORDERED_READINGS_SQL),
]


@pytest.fixture(scope="module")
def sf01():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.1")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_scans_over_many_blocks(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)
