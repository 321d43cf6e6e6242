"""Importance resampling against its definition, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from keyflow.llm import importance

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, weight string, score int"


def _features(text: str | None, buckets: int) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _texts() -> list[str | None]:
    rng = random.Random(5)
    topics = [[f"w{i}{t}" for i in range(40)] for t in "abc"]
    made = [" ".join(rng.choices(topics[i % 3], k=rng.randint(5, 60))) for i in range(60)]
    return [*made, None, "", " \n ", "ÉTÉ Été été", made[0], "x" * 300_000, "long one " * 50_000]


def test_draw_matches_the_definition(spark):
    texts, target = _texts(), ["w1a w2a w3a", None, "w1a w2a Ünder w3a"]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)] + [(None, texts[1], None, None)], COLUMNS)
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, seed=3)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]

    found = [_features(t, 10_000) for t in [*texts, texts[1]]]
    s = Counter(b for _, f in found for b in f)
    t = Counter(b for text in target for b in _features(text, 10_000)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want = []
    for i, (words, features) in enumerate(found[:-1]):
        weight = sum(map(gain, features)) // len(features) if features else 0
        h = int(hashlib.sha256(f"3:{i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    able = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for place, r in enumerate(able[: 30 * len(able) // 100], 1):
        r[4] = place
    rows = {r.doc_id: tuple(r) for r in got.collect()}
    lost = rows.pop(None)
    assert lost[2] == rows[1][2] and lost[3] is lost[4] is None
    assert rows == {r[0]: tuple(r[:5]) for r in want}


def test_documents_like_the_target_weigh_most(spark):
    docs = spark.createDataFrame(list(enumerate(_texts()[:60])), "doc_id long, text string")
    rows = importance.resample(docs, docs.where("doc_id % 3 = 1 and doc_id < 30")).collect()
    assert min(r.weight for r in rows if r.doc_id % 3 == 1) > max(r.weight for r in rows if r.doc_id % 3 != 1)


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    docs = spark.createDataFrame([(1, "a b c " * 20, None, None)], COLUMNS)
    assert importance.resample(none, docs).count() == 0
    assert [tuple(r)[:2] for r in importance.resample(docs, none).collect()] == [(1, 119)]
