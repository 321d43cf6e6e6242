"""Pack tokenised documents into sequences, neighbours in content side by side.

A document's hashed token counts are projected to :data:`DIMENSIONS` numbers, and its place on a
Hilbert curve through that space is its sort key: documents close on the curve have like content.
Documents are dealt into ranges of the key, laid end to end in its order, and cut every
``length`` tokens. What is left at a range's end is cut into powers of two, so nothing is padded.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import by_length, small

DIMENSIONS, BITS, HASHED = 3, 10, 1024
END_OF_DOCUMENT = 1
#: Documents whose keys set the range bounds, about.
BOUND_SAMPLE = 10_000

#: How the byte-level vocabulary splits texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary(NamedTuple):
    ranks: bytes
    """Byte pairs and their ids, one a line."""
    added: dict[str, int]
    """Tokens beside the byte pairs; a text is cut at them before it is split into pieces."""


class Encoder:
    """Token ids of texts, as little-endian 16-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        pairs = (line.split() for line in vocabulary.ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "bytes", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens=vocabulary.added
        )

    def encode(self, text: str | None) -> np.ndarray:
        return self.encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u2")


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates below ``2 ** bits``.

    Coordinates are turned into the curve's transposed form bit by bit, from the highest, and their
    bits are then interleaved (Skilling's method).
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(n):
            upper = (x[i] & q) > 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn = np.where((x[n - 1] & q) > 0, turn ^ (q - 1), turn)
        q >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


_BUCKET = np.arange(1 << 16) * 40503 % HASHED
_PROJECTION = np.random.default_rng(11).standard_normal((HASHED, DIMENSIONS))


def content_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert places of documents' hashed and projected token counts."""
    counts = np.zeros((len(documents), HASHED))
    for row, ids in zip(counts, documents):
        row += np.bincount(_BUCKET[ids], minlength=HASHED)
    counts = np.sqrt(counts)
    points = (counts @ _PROJECTION) / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    # Projections of unit vectors are about normal; this spreads them evenly over the grid.
    even = 1 / (1 + np.exp(-1.702 * points))
    return hilbert_index(np.minimum(even * (1 << BITS), (1 << BITS) - 1))


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", encoding="utf-8") as described:
        return Vocabulary(ranks.read(), {t["content"]: t["id"] for t in json.load(described)["added_tokens"]})


def _tokenised(docs: DataFrame, vocabulary: Vocabulary, bounds: np.ndarray | None = None) -> DataFrame:
    """``doc, key`` per row of ``docs (doc, text)``; equal content is told apart by a hash of ``doc``.

    With ``bounds`` of ranges of the key, also the token ``ids`` and the range's number, ``part``. One
    function does both, as every further one in a task takes another Python process and its memory.
    """
    kind = docs.schema["doc"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in small(by_length(batches, "text")):
            texts = [encoder.encode(text.as_py()) for text in batch.column("text")]
            keys = content_keys(texts) << 32 | batch.column("tie").to_numpy()
            columns = {"doc": batch.column("doc"), "key": pa.array(keys, pa.int64())}
            if bounds is not None:
                columns["ids"] = pa.array([x.tobytes() for x in texts], pa.binary())
                columns["part"] = pa.array(np.searchsorted(bounds, keys.astype(float)), pa.int32())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc {kind}, key long" + (", ids binary, part int" if bounds is not None else "")
    return docs.withColumn("tie", F.pmod(F.xxhash64("doc"), F.lit(1 << 32))).mapInArrow(work, schema)


class _Sequences:
    """Lays documents end to end and cuts them into sequences."""

    def __init__(self, part: int, length: int):
        self.next, self.length = part << 32, length
        self.open: list[tuple] = []
        self.filled = 0

    def add(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            piece = ids[start : start + self.length - self.filled]
            self.open.append((doc, start, len(ids), piece))
            start += len(piece)
            self.filled += len(piece)
            if self.filled == self.length:
                yield from self._close(self.length)

    def end(self) -> Iterator[tuple]:
        while self.filled:
            yield from self._close(1 << (self.filled.bit_length() - 1))

    def _close(self, size: int) -> Iterator[tuple]:
        """Write the first ``size`` open tokens as one sequence."""
        offset, rest = 0, []
        for doc, start, total, piece in self.open:
            taken = piece[: size - offset]
            if len(taken):
                yield doc, start, len(taken), total, self.next, offset, taken.astype("<u4").tobytes()
                offset += len(taken)
            if len(taken) < len(piece):
                rest.append((doc, start + len(taken), total, piece[len(taken) :]))
        self.open, self.filled, self.next = rest, self.filled - size, self.next + 1


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: the id, ``start, length, doc_tokens, sequence_id, offset, ids``.

    A document's tokens end with id 1, so null and empty texts have one token. ``start`` is the
    piece's place in its document and ``offset`` that in its sequence; ``ids`` holds little-endian
    32-bit token ids. Sequences have ``length`` tokens or, at the end of a range, a power of two.
    Rows with null or repeated ids are packed like others.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every = max(1, docs.count() // BOUND_SAMPLE)
    sampled = _tokenised(docs.where(F.pmod(F.xxhash64("doc"), F.lit(every)) == 0), vocabulary)
    bounds = np.array(sorted(set(sampled.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        types = [None, *[pa.int64()] * 5, pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t or doc_type) for c, t in zip(zip(*rows), types)], names)

        current, sequences, rows, doc_type = None, None, [], None
        for batch in batches:
            doc_type = batch.schema.field("doc").type
            for doc, ids, part in zip(*(batch.column(c) for c in ("doc", "ids", "part"))):
                if part.as_py() != current:
                    rows += sequences.end() if sequences else ()
                    current = part.as_py()
                    sequences = _Sequences(current, length)
                tokens = np.append(np.frombuffer(ids.as_py(), dtype="<u2"), np.uint16(END_OF_DOCUMENT))
                rows += sequences.add(doc.as_py(), tokens)
                if len(rows) >= 500:
                    yield batch_of(rows)
                    rows = []
        rows += sequences.end() if sequences else ()
        if rows:
            yield batch_of(rows)

    return (
        _tokenised(docs, vocabulary, bounds)
        .repartition("part").sortWithinPartitions("part", "key", "doc")
        .mapInArrow(pack, f"doc {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
        .withColumnRenamed("doc", id_col)
    )
