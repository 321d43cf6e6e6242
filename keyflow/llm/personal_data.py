"""Personal data in texts: exact patterns, and a semi-Markov conditional random field.

Patterns with a check (:func:`pattern_spans`) give the spans that are certain. The field adds
numbers written in ways the patterns don't cover. It cuts a run of digit groups into segments,
each a phone number, a card number, an address or nothing, and scores whole segments by their
digit count, grouping, separators and checksum. Segments have :data:`LONGEST` groups at most, so the
dynamic program over boundaries and kinds takes time in proportion to the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import small

KINDS = ("email", "ip", "card", "phone")
LONGEST = 8
#: Texts that are read to fit the field, at most.
TRAINING_DOCUMENTS = 4000

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Digit groups with up to three other characters of a number between them.
RUN = re.compile(r"[+(]{0,2}[0-9]++(?:[ ().+-]{1,3}[0-9]++)*+")
GROUP = re.compile(r"[0-9]+")


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind, in code points; spans of one kind don't overlap."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return [(KINDS[k], a, b) for a, k, b in sorted(spans)]


def _segment_features(text: str, groups: list[tuple[int, int]], i: int, j: int) -> tuple[list[str], int, int]:
    """Features of the segment of groups ``i`` to ``j - 1``, and its start and end in the text."""
    start, end = groups[i][0], groups[j - 1][1]
    between = {text[groups[k][1] : groups[k + 1][0]] for k in range(i, j - 1)}
    sizes = [b - a for a, b in groups[i:j]]
    digits = "".join(text[a:b] for a, b in groups[i:j])
    lead = text[max(0, start - 2) : start]
    opened = lead.endswith("(") and ")" in text[start:end]
    known = [
        f"digits {min(len(digits), 20)}", f"groups {len(sizes)}", f"sizes {'-'.join(map(str, sizes[-3:]))}",
        f"separators {' '.join(sorted(between)) if len(between) < 4 else 'many'}", f"bracket {opened}",
    ]
    if len(digits) >= 13:
        known.append(f"checksum {luhn(digits)}")
    if len(sizes) == 4 and between == {"."}:
        known.append(f"bytes {all(s <= 3 for s in sizes) and all(int(text[a:b]) < 256 for a, b in groups[i:j])}")
    return known, start - (1 if opened else 0), end


class SpanField:
    """Weights by (kind, feature); segments that are nothing weigh 0."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights or {}

    def lattice(self, text: str, groups: list[tuple[int, int]]) -> list[tuple[int, int, str | None, list[str], int, int]]:
        """Every segment the dynamic program may use; a group on its own may be nothing."""
        steps = []
        for i in range(len(groups)):
            steps.append((i, i + 1, None, [], 0, 0))
            for j in range(i + 1, min(len(groups), i + LONGEST) + 1):
                known, start, end = _segment_features(text, groups, i, j)
                steps += [(i, j, kind, known, start, end) for kind in KINDS[1:]]
        return steps

    def marginals(self, steps: list, size: int) -> np.ndarray:
        """Probability of each segment, by the forward-backward recursion over group boundaries."""
        scores = [sum(self.weights.get((s[2], f), 0.0) for f in s[3]) - 3.0 if s[2] else 0.0 for s in steps]
        ahead, behind = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
        ahead[0] = behind[size] = 0.0
        for s, score in zip(steps, scores):
            ahead[s[1]] = np.logaddexp(ahead[s[1]], ahead[s[0]] + score)
        for s, score in zip(reversed(steps), reversed(scores)):
            behind[s[0]] = np.logaddexp(behind[s[0]], score + behind[s[1]])
        return np.exp([ahead[s[0]] + score + behind[s[1]] - ahead[size] for s, score in zip(steps, scores)])

    def best(self, text: str, groups: list[tuple[int, int]], least: float) -> list[tuple[str, int, int]]:
        """Spans of the likeliest segmentation with a marginal of ``least`` or more."""
        steps = self.lattice(text, groups)
        likely = self.marginals(steps, len(groups))
        # Marginals over a half can't overlap, so they are the likeliest segmentation's.
        return [(s[2], s[4], s[5]) for s, p in zip(steps, likely) if s[2] and p >= least]


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Digit groups of the runs that hold eight digits or more, the fewest that identify anyone.

    Very long runs, such as tables of numbers, come in overlapping stretches: a segment has
    ``LONGEST`` groups at most, so each lies whole in one of them.
    """
    for run in RUN.finditer(text):
        if run.end() - run.start() >= 8:
            groups = [m.span() for m in GROUP.finditer(text, run.start(), run.end())]
            if sum(b - a for a, b in groups) >= 8:
                for i in range(0, max(1, len(groups) - LONGEST), 5 * LONGEST):
                    yield groups[i : i + 6 * LONGEST]


def _covered(spans: list[tuple[str, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that ``spans`` cover, in order and apart from each other."""
    starts, ends = [], []
    for start, end in sorted((a, b) for _, a, b in spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _between(groups: list[tuple[int, int]], covered: tuple[list[int], list[int]]) -> Iterator[list[tuple[int, int]]]:
    """What the covered stretches leave of a run of digit groups, in pieces of eight digits or more."""
    starts, ends = covered
    # Groups with the same covered stretches before them lie in one piece.
    for (inside, _), piece in groupby(groups, lambda g: (bisect_right(ends, g[0]) < bisect_left(starts, g[1]), bisect_right(ends, g[0]))):
        piece = list(piece)
        if not inside and sum(b - a for a, b in piece) >= 8:
            yield piece


def fit(texts: Iterable[str | None], rounds: int = 20) -> SpanField:
    """Learn from the spans that the patterns find, and from numbers that aren't any.

    The country code and its plus sign are left out of the features, and every phone number is
    also shown without them, so that the field knows numbers by their form.
    """
    field, examples = SpanField(), []
    for text in texts:
        text = text or ""
        spans = {(kind, start, end) for kind, start, end in pattern_spans(text) if kind != "email"}
        for groups in _runs(text):
            if len(groups) > LONGEST:
                continue
            for run in (groups, groups[1:]) if text[groups[0][0] - 1 : groups[0][0]] == "+" and len(groups) > 2 else (groups,):
                steps = field.lattice(text, run)
                inside = [(k, max(a, run[0][0] - 1), b) for k, a, b in spans if a < run[-1][1] and b > run[0][0]]
                gold = [n for n, s in enumerate(steps) if s[2] and any(s[2] == k and abs(s[4] - a) <= 1 and s[5] == b for k, a, b in inside)]
                examples.append((steps, len(run), gold))
    pace = 0.5
    for _ in range(rounds):
        for steps, size, gold in examples:
            change = -field.marginals(steps, size)
            change[gold] += 1
            for step, slope in zip(steps, change):
                if step[2] and abs(slope) > 1e-3:
                    for f in step[3]:
                        field.weights[step[2], f] = field.weights.get((step[2], f), 0.0) * 0.9999 + pace * slope
        pace *= 0.85
    return field


def find_spans(text: str | None, field: SpanField, least: float = 0.9) -> tuple[list, list]:
    """The pattern spans of a text, and all spans: these and what the field adds between them."""
    text = text or ""
    base = pattern_spans(text)
    covered, more = _covered(base), set()
    for groups in _runs(text):
        for free in _between(groups, covered):
            more.update(field.best(text, free, least))
    return base, sorted([*base, *more], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def training_sample(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> list[str | None]:
    """Up to ``documents`` texts with digits enough for a number, first in order of a hash of the text."""
    wanted = docs.where(F.regexp_like("text", F.lit(r"[0-9][0-9 ().-]{6,}[0-9]"))).select(
        F.substring("text", F.regexp_instr("text", F.lit(r"[0-9][0-9 ().-]{6,}[0-9]")) - 20, F.lit(120)).alias("text")
    )
    return [r.text for r in wanted.orderBy(F.xxhash64("text"), "text").limit(documents).collect()]


def find_personal_data(docs: DataFrame, field: SpanField, text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans``, arrays of (kind, start, end), to ``docs``.

    Offsets are code points, ends exclusive, in order of start, then kind. Null and empty texts have
    none. Columns of ``docs`` with the added names are replaced.
    """
    added = ["base_spans", "spans"]
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    named = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in small(batches):
            found = [find_spans(text.as_py(), field) for text in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([named(x[i]) for x in found], kind) for i in (0, 1))], [*batch.schema.names, *added]
            )

    spans = F.lit(None).cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return docs.mapInArrow(work, docs.withColumns({n: spans for n in added}).schema)


def mask_personal_data(docs: DataFrame, field: SpanField, text_col: str = "text") -> DataFrame:
    """Replace every span by its kind in brackets, such as ``[phone]``; other columns stay."""
    found = find_personal_data(docs.withColumnRenamed("spans", "_spans").withColumnRenamed("base_spans", "_base_spans"), field, text_col)
    text = F.col(text_col)
    # Overlapping spans are masked once, from the first one's start to the last one's end.
    masked = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out")),
        lambda done, s: F.struct(
            F.greatest(done.at, s.end).alias("at"),
            F.when(s.start >= done.at, F.concat(done.out, F.substr(text, done.at + 1, s.start - done.at), F.lit("["), s.kind, F.lit("]")))
            .otherwise(done.out).alias("out"),
        ),
        lambda done: F.concat(done.out, F.substr(text, done.at + 1)),
    )
    return (
        found.withColumn(text_col, F.when(F.size("spans") > 0, masked).otherwise(text)).drop("spans", "base_spans")
        .withColumnRenamed("_spans", "spans").withColumnRenamed("_base_spans", "base_spans")
    )
