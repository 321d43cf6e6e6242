"""Draw documents that read like a target text collection, by importance resampling.

Words and word pairs are hashed into buckets, and counted over all documents and over the target
texts. A bucket's gain is the logarithm of how much more frequent it is in the target; a document's
weight is the mean gain of its words and pairs. Gumbel noise, derived from the document's id, is
added to the weights, so the highest scores are a draw without replacement in proportion to the
weights, and the same draw on every run.

Texts are handled a batch at a time. They are joined with a separator, one pass of a regular
expression finds the words of all of them, and each word's place among the texts' offsets tells its
document, and with it the pairs that reach across two documents, which don't count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import by_length
from keyflow.operators.scans import RangeBlocks, Running, running

BUCKETS = 10_000
#: Digits, lower-case ASCII letters and everything beyond ASCII, as UTF-8 bytes.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOUND = np.dtype([("at", np.int64), ("word", np.uint32), ("pair", np.uint32)])


def _hashed(joined: bytes) -> Iterator[tuple[int, int, int]]:
    """Each word's start, its hash, and the hash of the word before it, a space and the word."""
    before = 0
    for found in WORD.finditer(joined):
        word = found[0]
        own = crc32(word)
        yield found.start(), own, crc32(word, crc32(b" ", before))
        before = own


def text_features(texts: Iterable[bytes | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, the number of the text that each lies in, and words per text."""
    texts = [text or b"" for text in texts]
    firsts = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
    found = np.fromiter(_hashed(b"\n".join(texts).lower()), _FOUND)
    owner = np.searchsorted(firsts, found["at"], "right") - 1
    inside = owner[1:] == owner[:-1]
    hashes = np.concatenate([found["word"], found["pair"][1:][inside]])
    return hashes % buckets, np.concatenate([owner, owner[1:][inside]]), np.bincount(owner, minlength=len(texts))


def feature_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words and word pairs of all texts fall into each bucket. Null texts have none."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in by_length(batches, "text"):
            total += np.bincount(text_features(batch.column("text").to_pylist(), buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    plain = texts.select(F.col(text_col).cast("binary").alias("text"))
    counted = plain.mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row a bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the source, floored."""
    size = len(source)
    more, fewer = float(source.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1) * more / ((s + 1) * fewer))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_features`` and ``weight`` (the floored mean gain, 0 without words) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number a bucket

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in by_length(batches, "_text"):
            buckets, owner, words = text_features(batch.column("_text").to_pylist(), len(gains))
            features = np.bincount(owner, minlength=batch.num_rows)
            # Sums of whole numbers, exact in doubles up to 2 ** 53.
            totals = np.bincount(owner, gains[buckets], minlength=batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (words, features, totals // np.maximum(features, 1)))],
                [id_col, "n_words", "n_features", "weight"],
            )

    plain = docs.select(id_col, F.col(text_col).cast("binary").alias("_text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return plain.mapInArrow(work, f"`{id_col}` {kind}, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, min_words: int = 20,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Score every document by its likeness to the ``target`` texts and draw ``percent`` of them.

    Returns ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, 3, ... by falling
    score, ties to the smaller id, and null for documents that aren't drawn. Only documents of
    ``min_words`` words or more take part in the draw, and the share is one of their number. A
    document without an id is weighed, but has no score and isn't drawn. Null texts count as empty.
    """
    gains = bucket_gains(feature_counts(docs, text_col), feature_counts(target, text_col))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 4294967296.0)))
    scored = weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise)
    able = F.coalesce((F.col("n_words") >= min_words) & F.col(id_col).isNotNull(), F.lit(False))
    # Texts are read once for the scores; ranking reads these few numbers again and again.
    scored = scored.withColumn("_able", able).checkpoint()
    drawn = percent * scored.where("_able").count() // 100
    ranked = running(
        scored, keys=[], order=[~F.col("_able"), -F.col("score"), F.col(id_col), F.col("weight"), F.col("n_features")],
        blocks=RangeBlocks(), specs=[Running("_place", "count")],
    )
    rank = F.when(F.col("_able") & (F.col("_place") <= drawn), F.col("_place"))
    return ranked.select(id_col, "n_features", "weight", "score", rank.alias("rank"))
