"""Words and word shingles of whole texts, as 64-bit hashes.

A word is a run of characters other than ASCII white space, with A-Z lower-cased. A text with
fewer words than the shingle width has one shingle, its whole word sequence; a text without words
has none.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

EMPTY = np.zeros(0, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, so that any bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    # bytes.lower() and bytes.split() act on ASCII only, which is this module's definition.
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    words = word_hashes(text)
    if not len(words):
        return EMPTY
    span = min(width, len(words))
    count = len(words) - span + 1
    joined = np.full(count, span, dtype=np.uint64)
    for i in range(span):
        joined = (joined + words[i : i + count]) * _STEP
        joined ^= joined >> np.uint64(29)
    return np.unique(mix(joined))
