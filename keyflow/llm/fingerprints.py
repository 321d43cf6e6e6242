"""Merkle trees over the sections, paragraphs and phrases of a text.

Boundaries depend on the text near them only, so an edit changes the pieces it touches and leaves
the others. Every boundary has a strength: phrase ends are weak, paragraph ends (line breaks)
strong, and the strongest paragraph ends close sections. The nodes of level L are the pieces
between boundaries of strength L or more, and a node's hash is made from those of its parts. Equal
roots mean equal texts; where roots differ, the branches that differ hold the edits.

A fingerprint is the root and the node hashes of the finest levels that have no more than
:data:`NODES` nodes, so its size is bounded for any text.
"""

from __future__ import annotations

import hashlib

import numpy as np

NODES = 256
LEVELS = 24
#: Strength that a line break adds to a boundary.
PARAGRAPH = 5
#: Levels written into a fingerprint: texts of different length still have one in common.
WRITTEN = 3

_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, dtype=np.uint64))
#: A random number per byte value, for the byte itself and the two before it.
_NEAR = np.random.default_rng(7).integers(1, 1 << 63, (3, 256), dtype=np.uint64)
#: Boundary strength by 16 hash bits: their trailing zeros, less one, so a fourth of all bytes end a piece.
_STRENGTH = np.array([max(0, (x & -x).bit_length() - 2) if x else 15 for x in range(1 << 16)], dtype=np.int8)


def _boundaries(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each byte with the two before it, and the strength of the boundary after it."""
    near = _NEAR[0][data]
    near[1:] += _NEAR[1][data[:-1]]
    near[2:] += _NEAR[2][data[:-2]]
    near *= np.uint64(0xD6E8FEB86659FD93)
    return near, _STRENGTH[near >> np.uint64(48)] + PARAGRAPH * (data == 10)


def _join(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash per run of ``hashes``, from the hashes and their places in the run."""
    place = np.arange(len(hashes)) - np.repeat(starts, sizes)
    mixed = np.add.reduceat(hashes * _POWERS[place % len(_POWERS)] + place.astype(np.uint64), starts)
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def tree(text: str | None) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from phrases up, each as (byte offsets of the nodes, node hashes)."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    if not len(data):
        return []
    hashes, ends = _boundaries(data)
    levels, offsets = [], np.arange(len(data))
    for level in range(1, LEVELS):
        cuts = np.flatnonzero(ends[:-1] >= level) + 1
        starts = np.r_[0, cuts]
        if levels:
            hashes = _join(hashes, starts, np.diff(np.r_[starts, len(hashes)]))
        else:  # overlapping triples of bytes keep the order without their places
            hashes = np.add.reduceat(hashes, starts)
        offsets, ends = offsets[starts], ends[np.r_[cuts - 1, len(ends) - 1]]
        levels.append((offsets, hashes))
        if len(hashes) == 1:
            break
    return levels


def _root(data: bytes, levels: list[tuple[np.ndarray, np.ndarray]]) -> str:
    """Root of the SHA-256 tree whose leaves are the nodes of the first of ``levels``.

    A leaf hashes its bytes, every other node the hashes of its children.
    """
    if not levels:
        return hashlib.sha256(data).hexdigest()
    starts = levels[0][0]
    nodes = [hashlib.sha256(b"\0" + data[a:b]).digest() for a, b in zip(starts, [*starts[1:], len(data)])]
    for offsets, _ in [*levels[1:], (starts[:1], None)]:
        cuts = [*np.searchsorted(starts, offsets), len(nodes)]
        nodes = [hashlib.sha256(b"\1" + b"".join(nodes[a:b])).digest() for a, b in zip(cuts, cuts[1:])]
        starts = offsets
    return nodes[0].hex()


def fingerprint(text: str | None) -> str:
    """``root|level:hashes|...``: the tree's root and up to :data:`WRITTEN` levels, finest first.

    Null and empty texts have the root of the empty text and no levels.
    """
    levels = tree(text)
    # Pieces of the lowest level are so short that unrelated texts have many in common.
    fit = max(next((i for i, (_, hashes) in enumerate(levels) if i and len(hashes) <= NODES), len(levels) - 1), 0)
    written = [f"{i}:{(levels[i][1] >> np.uint64(32)).astype('>u4').tobytes().hex()}" for i in range(fit, min(fit + WRITTEN, len(levels)))]
    return "|".join([_root((text or "").encode("utf-8", "replace"), levels[fit:])[:32], *written])


def likeness(one: str, other: str) -> float:
    """Share of equal nodes, 0 to 1, on the finest level that both fingerprints have.

    1 for equal roots only; without a common level, 0.
    """
    if one.split("|", 1)[0] == other.split("|", 1)[0]:
        return 1.0
    mine, theirs = (dict(x.split(":") for x in y.split("|")[1:]) for y in (one, other))
    common = [k for k in mine if k in theirs]
    if not common:
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(x[min(common, key=int)]), dtype=">u4") for x in (mine, theirs))
    nodes_a, count_a = np.unique(a, return_counts=True)
    nodes_b, count_b = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(nodes_a, nodes_b, assume_unique=True, return_indices=True)
    both = np.minimum(count_a[i], count_b[j]).sum()
    return min(float(both / max(len(a), len(b))), 0.999999)


def edited_ranges(one: str | None, other: str | None) -> list[tuple[int, int]]:
    """Byte ranges of ``one`` whose phrases ``other`` lacks, found from the top of the trees down.

    Branches with equal hashes aren't entered.
    """
    mine, theirs = tree(one), tree(other)
    size = len((one or "").encode("utf-8", "replace"))
    ranges = [(0, size)] if size else []
    for level in range(len(mine) - 1, -1, -1):
        offsets, hashes = mine[level]
        known = theirs[level][1] if level < len(theirs) else np.zeros(0, np.uint64)
        changed = ~np.isin(hashes, known)
        ends = np.r_[offsets[1:], size]
        starts_in = np.array([r[0] for r in ranges])
        inside = np.searchsorted(starts_in, offsets, side="right") - 1
        if len(ranges):
            within = (inside >= 0) & (offsets < np.array([r[1] for r in ranges])[np.maximum(inside, 0)])
            ranges = [(int(a), int(b)) for a, b in zip(offsets[changed & within], ends[changed & within])]
    merged: list[tuple[int, int]] = []
    for a, b in ranges:
        if merged and merged[-1][1] == a:
            merged[-1] = (merged[-1][0], b)
        else:
            merged.append((a, b))
    return merged
