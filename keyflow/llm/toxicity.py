"""Toxic spans and document scores from a linear-chain conditional random field.

The field labels every word of a text as toxic or not. A word's features are the word itself and
its first letters, as far as they are over-represented in toxic documents; neighbouring labels
depend on each other. Words without such features all have the same weight, so the stretches
between marked words are skipped with powers of one 2 x 2 matrix, which gives the exact marginals
of the whole chain at the cost of its marked words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import by_length

WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6)
#: Labelled documents that are read to fit a model, at most.
TRAINING_DOCUMENTS = 8000
#: Words on each side of a marked word that training looks at.
CONTEXT = 4
#: Distinct words whose weights a worker keeps.
KNOWN_WORDS = 200_000


def features(word: str) -> list[str]:
    word = word.lower()
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


@dataclass
class Model:
    weights: dict[str, float]
    """Weight of each feature for the label toxic."""
    bias: float
    transition: np.ndarray
    """Log potentials of (previous label, label)."""
    document: tuple[float, float, float] = (-4.0, 4.0, 2.0)
    """Logistic weights of a document: constant, highest marginal, log of 1 + their sum."""
    _powers: list = field(default_factory=list, repr=False)

    def emission(self, word: str) -> float:
        """Sum of the word's weights; 0 for a word without known features."""
        return sum(self.weights.get(f, 0.0) for f in features(word))

    def marginals(self, places: np.ndarray, emissions: np.ndarray, length: int) -> np.ndarray:
        """Probability of the label toxic at ``places`` of a chain of ``length`` words."""
        if not self._powers:
            step = np.exp(self.transition) * np.array([1.0, np.exp(self.bias)])
            power = np.eye(2)
            for _ in range(65):  # from then on, powers differ by a factor only
                self._powers.append(power / power.max())
                power = power @ step / power.max()
        skip = lambda n: self._powers[min(n, 64)]
        pair = np.exp(self.transition)
        at = [pair * np.array([1.0, np.exp(min(e + self.bias, 50.0))]) for e in emissions]
        gaps = np.diff(np.r_[-1, places, length]) - 1
        ahead, forward = np.array([1.0, 0.0]), []
        for gap, step in zip(gaps, at):
            ahead = ahead @ skip(gap) @ step
            ahead /= ahead.sum()
            forward.append(ahead)
        behind, out = skip(gaps[-1]) @ np.ones(2), np.zeros(len(places))
        for i in range(len(places) - 1, -1, -1):
            joint = forward[i] * behind
            out[i] = joint[1] / joint.sum()
            behind = skip(gaps[i]) @ at[i] @ behind
            behind /= behind.sum()
        return out

    def score(self, marginals: np.ndarray) -> float:
        constant, highest, total = self.document
        x = constant + (highest * marginals.max() + total * np.log1p(marginals.sum()) if len(marginals) else 0.0)
        return float(1 / (1 + np.exp(-x)))


class _Features(dict):
    """Word to its features, each word kept once."""

    def __missing__(self, word: str) -> list[str]:
        self[word] = found = features(word)
        return found


class _Emissions(dict):
    """Word to emission, filled as words appear."""

    def __init__(self, model: Model):
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = value = self.model.emission(word)
        return value


def _toxic_features(sample: DataFrame) -> list[str]:
    """Features found in more toxic documents than chance explains, and ten times as often there as elsewhere."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = _Features()
        for batch in by_length(batches, "text"):
            seen: Counter = Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen.update((f, toxic) for f in {f for w in set(WORD.findall(text or "")) for f in parts[w]})
            if seen:
                names, labels = zip(*seen)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(labels, pa.int32()), pa.array(seen.values(), pa.int64())], ["feature", "toxic", "n"])

    number = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = number.get(1, 0), number.get(0, 0)
    counts = sample.mapInArrow(count, "feature string, toxic int, n long").groupBy("feature").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")
    ).checkpoint()
    # A feature found n times is in toxic documents only by chance with probability share ** n. From
    # this n on, less than one of all features is.
    share = (toxic + 1) / (toxic + clean + 2)
    least = max(3, math.ceil(math.log(counts.count() + 1) / -math.log(share)))
    often = F.col("bad") / max(1, toxic) >= 10 * (F.col("good") + 0.5) / max(1, clean)
    return sorted(r.feature for r in counts.where((F.col("bad") >= least) & often).select("feature").collect())


def _windows(sample: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Labels of the words round every marked word, and (window, place, feature number) of the marks in them."""
    index = {f: i for i, f in enumerate(names)}
    width = 2 * CONTEXT + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = _Features()
        for batch in by_length(batches, "text"):
            gold, cells = [], []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                marks = [[index[f] for f in parts[w] if f in index] for w in WORD.findall(text or "")]
                for at in (i for i, m in enumerate(marks) if m):
                    window = range(at - CONTEXT, at + CONTEXT + 1)
                    gold.append([int(bool(toxic and 0 <= i < len(marks) and marks[i])) for i in window])
                    cells.append([k * len(index) + f for k, i in enumerate(window) if 0 <= i < len(marks) for f in marks[i]])
            yield pa.RecordBatch.from_arrays([pa.array(gold, pa.list_(pa.int8())), pa.array(cells, pa.list_(pa.int32()))], ["gold", "cells"])

    found = sample.mapInArrow(work, "gold array<tinyint>, cells array<int>").toArrow()
    cells = found["cells"].combine_chunks()
    rows = np.repeat(np.arange(len(cells)), pc.list_value_length(cells).to_numpy())
    places, numbers = np.divmod(pc.list_flatten(cells).to_numpy(), len(index))
    return pc.list_flatten(found["gold"]).to_numpy().reshape(-1, width), np.array([rows, places, numbers])


def fit(sample: DataFrame) -> Model:
    """Fit a model to ``sample (text, toxic)``, a bounded number of labelled documents.

    Words are labelled first: toxic if they stand in a toxic document and have a feature of toxic
    documents. Texts stay on the executors: the driver receives those features, the windows of
    labels round the words that have one, and two numbers a document.
    """
    sample = sample.select("text", F.col("toxic").cast("int").alias("toxic")).checkpoint()
    names = _toxic_features(sample)
    if not names:
        return Model({}, -8.0, np.zeros((2, 2)), (-4.0, 0.0, 0.0))
    truth, (rows, places, numbers) = _windows(sample, names)
    flat = rows * truth.shape[1] + places
    weights, bias, pair = np.zeros(len(names)), -3.0, np.zeros((2, 2))
    memory = [np.full(len(names), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    observed = np.array([[np.mean((truth[:, :-1] == a) & (truth[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)])
    for _ in range(150):
        emission = np.bincount(flat, weights[numbers], truth.size).reshape(truth.shape) + bias
        single, double = _expected(emission, pair)
        gap = truth - single
        slopes = [
            np.bincount(numbers, gap.ravel()[flat], len(names)) / len(truth) - 1e-5 * weights,
            gap.sum() / len(truth) - 1e-4 * bias,
            (observed - double) * (truth.shape[1] - 1) - 1e-2 * pair,
        ]
        memory = [m + s * s for m, s in zip(memory, slopes)]
        weights, bias, pair = (v + 0.5 * s / np.sqrt(m) for v, s, m in zip((weights, bias, pair), slopes, memory))
    model = Model(dict(zip(names, weights.tolist())), float(bias), pair)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Emissions(model)
        for batch in by_length(batches, "text"):
            found = [_summary(_mark(WORD.findall(text or ""), known, model)[1]) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found)), batch.column("toxic")], ["most", "sum", "toxic"])

    summary = sample.mapInArrow(summaries, "most double, sum double, toxic int").toArrow()
    model.document = _logistic(np.c_[summary["most"].to_numpy(), summary["sum"].to_numpy()], summary["toxic"].to_numpy())
    return model


def _expected(emission: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of the label toxic, and the mean of those of neighbouring labels, over windows."""
    n, width = emission.shape
    weight = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -40, 40))], axis=-1)
    step = np.exp(pair)
    ahead = np.empty((width, n, 2))
    behind = np.ones((width, n, 2))
    ahead[0] = weight[:, 0]
    for t in range(1, width):
        ahead[t] = ahead[t - 1] @ step * weight[:, t]
        ahead[t] /= ahead[t].sum(1, keepdims=True)
    for t in range(width - 2, -1, -1):
        behind[t] = (behind[t + 1] * weight[:, t + 1]) @ step.T
        behind[t] /= behind[t].sum(1, keepdims=True)
    both = ahead * behind
    single = (both[..., 1] / both.sum(-1)).T
    joint = np.einsum("tna,ab,tnb->tnab", ahead[:-1], step, behind[1:] * weight.transpose(1, 0, 2)[1:])
    return single, (joint / joint.sum((2, 3), keepdims=True)).mean((0, 1))


def _summary(marginals: np.ndarray) -> tuple[float, float]:
    return (float(marginals.max()), float(np.log1p(marginals.sum()))) if len(marginals) else (0.0, 0.0)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Weights of a logistic regression with a little shrinkage, by Newton's method."""
    x = np.c_[np.ones(len(x)), x]
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3)
        w += np.linalg.solve(curve, x.T @ (y - p) - 0.05 * w)
    return tuple(w.tolist())


def _mark(tokens: list[str], known: _Emissions, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Places of words with known features, and their marginals."""
    emissions = np.fromiter(map(known.__getitem__, tokens), float, len(tokens))
    places = np.flatnonzero(emissions)
    return places, model.marginals(places, emissions[places], len(tokens)) if len(places) else np.zeros(0)


def training_sample(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text`` and ``toxic`` of about ``documents`` rows of ``labels (doc_id, toxic)``, all if there are fewer.

    Rows are chosen by a hash of their id, so every run takes the same ones. Null ids and labels are
    left out, and of rows that repeat an id one is taken.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_documents(docs: DataFrame, model: Model, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """Add ``score``, ``predicted`` (1 from ``threshold`` on) and ``toxic_spans`` to ``docs``.

    A span is (start, end, probability) of a word whose marginal is a half or more, in code
    points. Scores use the text alone. Null and empty texts get the score of a text without toxic
    words. Columns of ``docs`` with the added names are replaced.
    """
    added = ["score", "predicted", "toxic_spans"]
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = _Emissions(model)
        for batch in by_length(batches, text_col):
            scores, spans = [], []
            for text in batch.column(text_col):
                text = text.as_py() or ""
                places, marginals = _mark(WORD.findall(text), known, model)
                scores.append(model.score(marginals))
                likely = {int(p): float(m) for p, m in zip(places, marginals) if m >= 0.5}
                spans.append([(*w.span(), likely[i]) for i, w in enumerate(WORD.finditer(text)) if i in likely] if likely else [])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array([int(s >= threshold) for s in scores], pa.int32()),
                 pa.array([[dict(zip(("start", "end", "probability"), s)) for s in x] for x in spans], spans_type)],
                [*batch.schema.names, *added],
            )

    schema = docs.withColumns({
        "score": F.lit(0.0), "predicted": F.lit(0),
        "toxic_spans": F.lit(None).cast("array<struct<start:bigint,end:bigint,probability:double>>"),
    }).schema
    return docs.mapInArrow(work, schema)
