"""Secrets in texts: exact patterns, and automata inferred from the credentials that these find.

The patterns (:func:`pattern_spans`) find credentials by a word before them or by their own form. From
examples of each kind, :func:`learn` infers a probabilistic automaton by state merging: all examples
form a prefix tree, and states of it whose continuations are alike, as far as their counts can tell,
become one. Another automaton is inferred from ordinary runs of the same characters, such as addresses
and long words. A run that the patterns leave is a secret, too, if the automaton of some kind makes it
much likelier than the ordinary one does. So a key format that is known from assignments is also
found where no such word stands before it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import by_length

KINDS = ("assign", "access", "hex")
#: The kind of runs that are no credentials.
ORDINARY = "ordinary"
#: Examples of each kind that the automata are inferred from, about.
EXAMPLES = 1000
#: Examples are no longer than this; longer runs are scored all the same.
LONGEST_EXAMPLE = 200
#: Characters of the shortest run that is scored.
SHORTEST = 16

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{%d,}" % SHORTEST)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind, in code points; spans of one kind don't overlap."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return [(KINDS[k], a, b) for a, k, b in sorted(spans)]


def _free_runs(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Runs of credential characters that no span touches, without full stops at their end."""
    taken, at = sorted((a, b) for _, a, b in spans), 0
    covered = 0
    for run in RUN.finditer(text):
        while at < len(taken) and taken[at][0] < run.end():
            covered = max(covered, taken[at][1])
            at += 1
        end = run.start() + len(run[0].rstrip("."))
        if covered <= run.start() and end - run.start() >= SHORTEST:
            yield run.start(), end


class State:
    """A state of the automaton: how often it is reached, how often it ends, and where symbols lead."""

    __slots__ = ("visits", "ends", "next")

    def __init__(self) -> None:
        self.visits = self.ends = 0
        self.next: dict[str, list] = {}  # symbol: [state, count]


def _prefix_tree(examples: Iterable[str]) -> State:
    root = State()
    for example in examples:
        state = root
        state.visits += 1
        for symbol in example:
            step = state.next.setdefault(symbol, [None, 0])
            step[0] = step[0] or State()
            step[1] += 1
            state = step[0]
            state.visits += 1
        state.ends += 1
    return root


def compatible(one: State, other: State, doubt: float) -> bool:
    """Whether all continuations of two states are equally frequent, by Hoeffding's bound at ``doubt``.

    ``other`` is still a tree, so following both ends.
    """
    width = math.sqrt(math.log(2 / doubt) / 2)
    pairs = [(one, other)]
    while pairs:
        a, b = pairs.pop()
        most = width * (a.visits**-0.5 + b.visits**-0.5)
        if most >= 1:
            continue  # too few examples to tell anything apart here or further on
        if abs(a.ends / a.visits - b.ends / b.visits) > most:
            return False
        for symbol in a.next.keys() | b.next.keys():
            x, y = a.next.get(symbol), b.next.get(symbol)
            if abs((x[1] if x else 0) / a.visits - (y[1] if y else 0) / b.visits) > most:
                return False
            if x and y:
                pairs.append((x[0], y[0]))
    return True


def _fold(into: State, tree: State) -> None:
    """Add the counts of ``tree`` to ``into`` and to what its symbols lead to."""
    pairs = [(into, tree)]
    while pairs:
        a, b = pairs.pop()
        a.visits += b.visits
        a.ends += b.ends
        for symbol, (state, count) in b.next.items():
            if symbol in a.next:
                a.next[symbol][1] += count
                pairs.append((a.next[symbol][0], state))
            else:
                a.next[symbol] = [state, count]


class Automaton:
    """Probabilities of strings; lengths are scored beside the states, which can't count them."""

    def __init__(self, states: list[State], lengths: Counter):
        number = {id(s): n for n, s in enumerate(states)}
        self.steps = [{c: (number[id(s)], math.log(n / state.visits)) for c, (s, n) in state.next.items()} for state in states]
        self.rare = [math.log(0.1 / (state.visits + 10)) for state in states]
        self.lengths, self.examples = lengths, lengths.total()

    def log_likelihood(self, text: str) -> float:
        state, total = 0, math.log((self.lengths[len(text)] + 0.01) / (self.examples + 1))
        for symbol in text:
            step = self.steps[state].get(symbol)
            if step:
                state = step[0]
                total += step[1]
            else:  # an unknown continuation starts again
                total += self.rare[state]
                state = 0
        return total


def infer(examples: Iterable[str], doubt: float = 0.01) -> Automaton:
    """Merge compatible states of the examples' prefix tree, the most frequent ones first."""
    examples = list(examples)
    kept = [_prefix_tree(examples)]
    known = {id(kept[0])}
    while True:
        edges = [(count, symbol, n, state) for n, s in enumerate(kept) for symbol, (state, count) in s.next.items() if id(state) not in known]
        if not edges:
            return Automaton(kept, Counter(map(len, examples)))
        count, symbol, parent, state = max(edges, key=lambda e: (e[0], -e[2], e[1]))
        for target in kept:
            if compatible(target, state, doubt):
                kept[parent].next[symbol][0] = target
                _fold(target, state)
                break
        else:
            kept.append(state)
            known.add(id(state))


class Formats:
    """The automaton of each kind of credential, and how much likelier than ordinary text a secret is."""

    def __init__(self, examples: dict[str, list[str]]):
        ordinary = examples.get(ORDINARY, [])
        self.ordinary = infer(ordinary)
        self.kinds = {kind: infer(examples[kind]) for kind in KINDS if examples.get(kind)}
        self.least = {}
        for kind in self.kinds:
            own = sorted(self.gain(x, kind) for x in examples[kind])
            other = max((self.gain(x, kind) for x in ordinary), default=0.0)
            # Above all ordinary runs by half their distance to the middle credential.
            self.least[kind] = max(own[len(own) // 20], (other + own[len(own) // 2]) / 2, 0.0)

    def gain(self, text: str, kind: str) -> float:
        """Logarithm of the likelihood ratio, for each character."""
        return (self.kinds[kind].log_likelihood(text) - self.ordinary.log_likelihood(text)) / len(text)

    def kind_of(self, text: str) -> str | None:
        """The likeliest kind that ``text`` is a credential of, if any."""
        above = [(self.gain(text, kind) - self.least[kind], kind) for kind in self.kinds]
        best = max(above, default=(-1.0, None))
        return best[1] if best[0] >= 0 else None


def find_spans(text: str | None, formats: Formats) -> tuple[list, list]:
    """The pattern spans of a text, and all spans: these and the runs that a format explains."""
    text = text or ""
    base = pattern_spans(text)
    more = [(kind, a, b) for a, b in _free_runs(text, base) if (kind := formats.kind_of(text[a:b]))]
    return base, sorted([*base, *more], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _examples(text: str) -> Iterator[tuple[str, str]]:
    spans = pattern_spans(text)
    for kind, start, end in spans:
        yield kind, ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end]
    for start, end in _free_runs(text, spans):
        yield ORDINARY, text[start:end]


def example_credentials(docs: DataFrame, text_col: str = "text", most: int = EXAMPLES) -> dict[str, list[str]]:
    """About ``most`` distinct examples of each kind from all texts, the first ones by hash.

    Each task keeps its own first ``most``, and the cut among theirs is found by counting hashes, so
    the driver receives hardly more rows than it keeps.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[str, dict[str, int]] = {}

        def cut(kind: str) -> None:
            first[kind] = dict(sorted(first[kind].items(), key=lambda e: (e[1], e[0]))[:most])

        for batch in by_length(batches, "text"):
            for text in batch.column("text").to_pylist():
                for kind, example in _examples(text or ""):
                    if len(example) <= LONGEST_EXAMPLE:
                        first.setdefault(kind, {})[example] = crc32(example.encode())
            for kind in first:
                if len(first[kind]) > 4 * most:
                    cut(kind)
        for kind in first:
            cut(kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(first[kind])), pa.array(list(first[kind])), pa.array(list(first[kind].values()), pa.int64())],
                ["kind", "example", "hash"],
            )

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(work, "kind string, example string, hash long").distinct()
    found = found.withColumn("step", F.floor(64 * F.log2(F.col("hash") + 1))).checkpoint()
    counted = found.groupBy("kind", "step").count().collect()  # some two thousand steps a kind at most
    wanted = F.lit(False)
    for kind in {r.kind for r in counted}:
        total = 0
        for step, n in sorted((r.step, r["count"]) for r in counted if r.kind == kind):
            total += n
            if total >= most:
                break
        wanted = wanted | ((F.col("kind") == kind) & (F.col("step") <= step))
    examples: dict[str, list[str]] = {}
    for r in sorted(found.where(wanted).collect(), key=lambda r: (r.hash, r.example)):
        if len(examples.setdefault(r.kind, [])) < most:
            examples[r.kind].append(r.example)
    return examples


def find_secrets(docs: DataFrame, formats: Formats, text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans``, arrays of (kind, start, end), to ``docs``.

    Offsets are code points, ends exclusive, in order of start, then kind. Null and empty texts have
    none. Columns of ``docs`` with the added names are replaced.
    """
    added = ["base_spans", "spans"]
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(formats)  # bounded by the number of examples
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    named = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formats = shared.value
        for batch in by_length(batches, text_col):
            found = [find_spans(text, formats) for text in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([named(x[i]) for x in found], kind) for i in (0, 1))], [*batch.schema.names, *added]
            )

    spans = F.lit(None).cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return docs.mapInArrow(work, docs.withColumns({n: spans for n in added}).schema)
