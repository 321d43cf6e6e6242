"""Hard negatives against scores of all pairs, on small vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, key string, score string"


def _expected(ids, vectors, labels, anchors, positives, negatives):
    rows = []
    whole = np.floor(256 * vectors).astype(np.int64)
    for a in anchors:
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        scores = scores.tolist()
        others = [x for x in order if labels[x] != labels[a]]
        for p in [x for x in order if labels[x] == labels[a] and x != a][:positives]:
            fits = [x for x in others if 30 * scores[p] <= 100 * scores[x] <= 90 * scores[p]]
            rows += [(ids[a], ids[p], n, ids[x], scores[p], scores[x]) for n, x in enumerate(fits[:negatives], 1)]
    return sorted(tuple(map(int, r)) for r in rows)


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_matches_all_pairs(spark, monkeypatch, spread):
    """Clustered and scattered vectors, in many small blocks, with copies, zeros and unequal norms."""
    monkeypatch.setattr(hard_negatives, "SMALL_BLOCK", 64)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 20))
    vectors = centres[rng.integers(0, 6, 500)] + spread * rng.standard_normal((500, 20))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:160] = vectors[100]  # a group of copies
    vectors[200:210] = 0
    vectors[300:310] *= 3
    vectors = vectors.astype(np.float32).astype(float)
    labels = rng.integers(0, 4, 500)
    labels[7] = 99  # the only row of its label
    rows = [(i, v, int(l), "clash", None) for i, (v, l) in enumerate(zip(vectors.tolist(), labels))]
    odd = [(900, None, 1, None, None), (901, [1.0, None], 1, None, None), (902, [float("nan")] * 20, 1, None, None),
           (903, [float("inf")] * 20, 1, None, None), (904, [1.0] * 20, None, None, None), (None, [1.0] * 20, 1, None, None)]
    made = spark.createDataFrame([*rows, *odd, rows[14], rows[5]], COLUMNS)
    got = hard_negatives.mine_hard_negatives(made, F.col("vec_id") % 7 == 0, positives=3, negatives=4)
    want = _expected(np.arange(500), vectors, labels, range(0, 500, 7), 3, 4)
    assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("size", [3e5, 1.5e6])
def test_long_vectors_have_exact_scores(spark, size):
    """Scores beyond 2 ** 53, where sums of doubles are no longer exact, some of them apart by little."""
    rng = np.random.default_rng(5)
    vectors = size * (1 + 0.4 * rng.standard_normal((200, 20)))
    vectors[100:] = vectors[:100] * rng.choice([1, 0.5], 100)[:, None]
    vectors[100:, 3] += 1 / 256
    labels = rng.integers(0, 4, 200)
    made = spark.createDataFrame([(i, v, int(l), None, None) for i, (v, l) in enumerate(zip(vectors.tolist(), labels))], COLUMNS.replace("float", "double"))
    got = hard_negatives.mine_hard_negatives(made, F.col("vec_id") % 7 == 0)
    want = _expected(np.arange(200), vectors, labels, range(0, 200, 7), 5, 10)
    assert max(r[4] for r in want) > 2**53
    assert sorted(map(tuple, got.collect())) == want


def test_few_rows_and_none(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0
    rows = [(1, [1.0, 0.0], 1, None, None), (2, [1.0, 0.1], 1, None, None), (3, [0.5], 2, None, None)]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") == 1)
    assert [tuple(r) for r in got.collect()] == [(1, 2, 1, 3, 65536, 32768)]
