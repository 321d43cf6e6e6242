"""Hard negatives: for pairs of an anchor and a like-labelled row, the most similar rows of other labels.

Both the positives and the negatives of an anchor are the best-scored rows within a window of inner
products, which :func:`best_in_windows` finds by a threshold join. Anchors meet all rows block by
block. A block of rows is indexed by dimension, and the index leaves out the last dimensions of a row
once their norm is too small to reach the threshold alone. Partial scores are added up along the
index, rows whose remaining norm can't lift them to the threshold are pruned, and what the index
left out is added for those that stay. The threshold starts high and is lowered until the windows
are full, so most rows are never scored in whole. Pruning allows for rounding, and the scores of
vectors too long for exact sums of doubles are added up again in whole numbers.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and anchors of one block, at most about; a task holds one block of each.
BLOCK = 1 << 17
#: Rows that a block has at least before a table is cut for more tasks.
SMALL_BLOCK = 1 << 12
#: One in so many rows is searched first, for the scores that the others have to reach.
FIRST = 16
#: Shares of the highest possible score that thresholds are lowered to, one after the other.
LEVELS = (0.6, 0.45, 0.35, 0.25, 0.12)
#: Dimensions that are added up at once, and anchors that are scored at once.
GROUP, TILE = 8, 32
#: Scores lie between these; higher or lower inner products are set to them.
LOWEST, HIGHEST = 1 - (1 << 63), (1 << 63) - 1


class BlockIndex:
    """Vectors of a block by dimension, strongest dimensions first."""

    def __init__(self, vectors: np.ndarray):
        strength = (vectors**2).sum(0)
        self.dims = np.argsort(-strength, kind="stable")
        self.groups = [self.dims[i : i + GROUP] for i in range(0, len(self.dims), GROUP)]
        self.by_dim = [np.ascontiguousarray(vectors[:, dims].T) for dims in self.groups]
        squares = [(part**2).sum(0) for part in self.by_dim]
        #: Norm of each row from every group of dimensions on.
        self.remaining = np.sqrt(np.cumsum([np.zeros(len(vectors)), *squares[::-1]], axis=0)[::-1])
        self.norms = self.remaining[0].copy()
        # Sums of doubles may be off by so much of the two norms' product.
        self.remaining += (len(self.dims) + 8) * 2.0**-52 * self.norms

    def search(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of all pairs whose score reaches the query's ``least``, by query."""
        norms = np.linalg.norm(queries, axis=1)
        exact, least = least, least - np.abs(least) * 2.0**-52  # as doubles, rounded down
        reach = np.min(np.where(norms > 0, least / np.maximum(norms, 1), np.where(least > 0, np.inf, -np.inf)))
        # A row is indexed up to the group from which its remaining norm can't reach any threshold.
        held = (self.remaining[:-1] >= reach).sum(0)
        rows = np.argsort(-held, kind="stable")
        score = np.zeros((len(queries), len(rows)))
        for g, (dims, part) in enumerate(zip(self.groups, self.by_dim)):
            listed = int(np.searchsorted(-held[rows], -g, "left"))
            if not listed:
                break
            score[:, :listed] += queries[:, dims] @ part[:, rows[:listed]]
            alive = (score + norms[:, None] * self.remaining[np.minimum(g + 1, held[rows]), rows] >= least[:, None]).any(0)
            if alive.sum() < len(rows) / 2:
                rows, score = rows[alive], score[:, alive]
        left = self.remaining[held[rows], rows]
        query, place = np.nonzero(score + norms[:, None] * left >= least[:, None])
        row, found = rows[place], score[query, place]
        for g in range(int(held[row].min(initial=len(self.groups))), len(self.groups)):
            more = np.flatnonzero(held[row] <= g)
            found[more] += np.einsum("ij,ji->i", queries[query[more]][:, self.groups[g]], self.by_dim[g][:, row[more]])
        near = found + norms[query] * self.remaining[-1][row] >= least[query]
        query, row = query[near], row[near]
        found = self._whole(queries, norms, query, row, found[near])
        reached = found >= exact[query]
        return query[reached], row[reached], found[reached]

    def _whole(self, queries: np.ndarray, norms: np.ndarray, query: np.ndarray, row: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Scores of pairs as 64-bit numbers; ``found`` is exact where the norms' product is below 2 ** 52."""
        if norms.max(initial=0) * self.norms.max(initial=0) < 2.0**52:
            return found.astype(np.int64)
        most = norms[query] * self.norms[row]
        scores = np.where(most < 2.0**52, found, 0).astype(np.int64)
        long = np.flatnonzero((most >= 2.0**52) & (most < 2.0**62))
        for dims, part in zip(self.groups, self.by_dim if len(long) else ()):
            scores[long] += np.einsum("ij,ji->i", queries[query[long]][:, dims].astype(np.int64), part[:, row[long]].astype(np.int64))
        for i in np.flatnonzero(most >= 2.0**62):
            parts = (zip(queries[query[i], dims].tolist(), part[:, row[i]].tolist()) for dims, part in zip(self.groups, self.by_dim))
            scores[i] = min(max(sum(int(a) * int(b) for pairs in parts for a, b in pairs), LOWEST), HIGHEST)
        return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > 4 * k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def fill_windows(queries: np.ndarray, owners: np.ndarray, labels: np.ndarray, windows: list, rows: np.ndarray, ids: np.ndarray,
                 row_labels: np.ndarray, k: int, same: bool) -> list[tuple[int, int, int, int]]:
    """(query, key, row id, score) of the ``k`` best rows in each query's windows ``{key, low, high}``.

    A row counts if its label equals the query's (``same``) or differs, and its id isn't the query's.
    """
    out: list[tuple[int, int, int, int]] = []
    if not len(rows):
        return out
    index = BlockIndex(rows)
    top = np.minimum(np.linalg.norm(queries, axis=1) * index.norms.max(), 2.0**62)
    floor = np.array([min(w["low"] for w in own) for own in windows], np.int64)
    waiting = np.arange(len(queries))
    for level in (*LEVELS, None):
        left = []
        for start in range(0, len(waiting), TILE):
            tile = waiting[start : start + TILE]
            least = floor[tile] if level is None else np.maximum((level * top[tile]).astype(np.int64), floor[tile])
            query, row, score = index.search(queries[tile], least)
            fits = ((row_labels[row] == labels[tile][query]) == same) & (ids[row] != owners[tile][query])
            query, row, score = query[fits], row[fits], score[fits]
            ends = np.searchsorted(query, np.arange(len(tile) + 1))
            for n, (q, reached) in enumerate(zip(tile, least)):
                own, own_ids = score[ends[n] : ends[n + 1]], ids[row[ends[n] : ends[n + 1]]]
                picked = []
                for w in windows[q]:
                    inside = np.flatnonzero((own >= w["low"]) & (own <= w["high"]))
                    if len(inside) < k and reached > w["low"]:
                        left.append(q)  # lower rows may belong to this window
                        break
                    best = inside[_best(own[inside], own_ids[inside], k)]
                    if len(best) and own[best[0]] == HIGHEST:
                        raise OverflowError(f"the score of rows {owners[q]} and {own_ids[best[0]]} exceeds 64 bits")
                    picked += [(int(owners[q]), w["key"], i, int(s)) for i, s in zip(own_ids[best].tolist(), own[best].tolist())]
                else:
                    out += picked
        waiting = np.array(left, int)
        if not len(waiting):
            break
    return out


def _matrix(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = np.floor(scale * pc.list_flatten(column).to_numpy().astype(float))
    return matrix


def _search(windows: DataFrame, anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], k: int, same: bool, scale: int) -> DataFrame:
    """(query, key, id, score) of the best rows of every block in each window."""
    listed = windows.groupBy("query").agg(F.collect_list(F.struct("key", "low", "high")).alias("windows"))
    across, down = blocks

    def block(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64(name, F.lit("block")), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = listed.join(anchors, "query").select("*", block("query", across).alias("a")).select("*", every(down).alias("r"))
    held = rows.select("*", block("id", down).alias("r")).select("*", every(across).alias("a"))

    def work(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (asked, held))
            ids, labels, matrix = held["id"].to_numpy(), held["label"].to_numpy(), _matrix(held["vector"], width, scale)
            if len(np.unique(ids)) < len(ids):  # of rows with one id, the first by label and vector
                order = np.lexsort((*matrix.T[::-1], labels, ids))
                order = order[np.unique(ids[order], return_index=True)[1]]
                ids, labels, matrix = ids[order], labels[order], matrix[order]
            found = fill_windows(
                _matrix(asked["vector"], width, scale), asked["query"].to_numpy(), asked["label"].to_numpy(),
                asked["windows"].to_pylist(), matrix, ids, labels, k, same,
            )
        return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in range(4)], ["query", "key", "id", "score"])

    # Both sides are dealt by hashed ids, so no label or group of copies fills a block.
    return asked.groupBy("a", "r").cogroup(held.groupBy("a", "r")).applyInArrow(work, "query long, key long, id long, score long")


def best_in_windows(windows: DataFrame, anchors: DataFrame, rows: DataFrame, k: int, same: bool, scale: int, sizes: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows in each window: ``query``, ``key``, ``id``, ``score`` and ``rank``.

    ``windows`` holds ``query``, ``key``, ``low`` and ``high``, ``anchors`` each query's ``vector`` and
    ``label``, ``rows`` ``id``, ``vector`` and ``label``; ``sizes`` are the numbers of anchors and rows.
    One row in :data:`FIRST` is searched first. The k-th score found there is a lower bound of the k-th of
    all, so the search of the other rows starts at it and returns few rows beyond the result.
    """
    best = Window.partitionBy("query", "key").orderBy(F.desc("score"), "id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    wanted = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(rows: int) -> tuple[int, int]:
        return max(-(-sizes[0] // BLOCK), 1), max(-(-rows // BLOCK), min(wanted, -(-rows // SMALL_BLOCK)), 1)

    early = F.pmod(F.xxhash64("id", F.lit("first")), F.lit(FIRST)) == 0
    first = ranked(_search(windows, anchors, rows.where(early), blocks(sizes[1] // FIRST), k, same, scale)).checkpoint()
    reached = first.where(F.col("rank") == k).select("query", "key", F.col("score").alias("reached"))
    raised = windows.join(reached, ["query", "key"], "left").select("query", "key", F.greatest("low", "reached").alias("low"), "high")
    rest = _search(raised, anchors, rows.where(~early), blocks(sizes[1]), k, same, scale)
    return ranked(first.drop("rank").union(rest))


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Negatives for every anchor and each of its positives, hardest first.

    Components are multiplied by ``scale`` and floored; a score is the inner product of two rows. An
    anchor's positives are the ``positives`` best-scored other rows of its label. Its negatives for
    one of them are the ``negatives`` best rows of other labels whose score is ``least`` to ``most``
    percent of the positive's. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``; pairs without negatives have
    no row.

    Rows with a null id, label or vector, or a null or non-finite component, take no part. Of rows with
    one id, the first by label and vector counts. Scores are exact; one that exceeds 64 bits is an error.
    """
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.col(label_col).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    sizes = tuple(rows.agg(F.count_if("anchor"), F.count(F.lit(1))).first())
    anchors = rows.where("anchor").groupBy(F.col("id").alias("query")).agg(F.min(F.struct("label", "vector")).alias("v")).select("query", "v.*")
    rows = rows.drop("anchor")
    whole = anchors.select("query", F.lit(0).cast("long").alias("key"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    near = best_in_windows(whole, anchors, rows, positives, True, scale, sizes).checkpoint()

    def share(percent: int) -> Column:
        return F.col("score").cast("decimal(19,0)") * F.lit(Decimal(percent) / 100)  # doubles would round long scores

    windows = near.select(
        "query", F.col("id").alias("key"),
        F.ceil(share(least)).cast("long").alias("low"), F.floor(share(most)).cast("long").alias("high"),
    ).where("low <= high")
    hard = best_in_windows(windows, anchors, rows, negatives, False, scale, sizes).withColumnRenamed("id", "negative_id")
    pairs = near.select("query", F.col("id").alias("key"), F.col("score").alias("positive_score"))
    return hard.join(pairs, ["query", "key"]).select(
        F.col("query").alias("anchor_id"), F.col("key").alias("positive_id"), "rank", "negative_id",
        "positive_score", F.col("score").alias("negative_score"),
    )
