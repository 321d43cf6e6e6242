"""Near-duplicate vectors by cosine similarity.

Spherical k-means, fitted on a bounded sample, divides the vectors into cells. Every vector is
filed in its nearest cell and also visits the cells that are nearly as near, where a similar vector
may be filed. Within a cell, vectors are dealt into blocks of bounded size, and every pair of
blocks is compared with one matrix product, so a crowded cell is spread over many tasks. Equal
vectors count as one, with their number, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components

#: Vectors that the cells are fitted on, at most.
SAMPLE = 20_000
#: Vectors in a cell that the number of cells aims at, and the most cells.
CELL, MOST_CELLS = 1000, 1024
#: Vectors in a block, about.
BLOCK = 1000
#: How much lower than its best cell's similarity a visited cell's may be. Two vectors with a
#: cosine of 0.93 differ by a vector of length 0.37, which in d dimensions changes the similarity
#: to a centre by 0.37 / sqrt(d) as a rule; this is four times that for d = 64.
MARGIN = 0.2


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(vectors, len(vectors) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(cell: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """``node, links, root`` of one pair of blocks: vectors linked, and their group's smallest node."""
    nothing = pd.DataFrame({"node": np.zeros(0, np.int64), "links": np.zeros(0, np.int64), "root": np.zeros(0, np.int64)})
    first, second = cell["low"].iloc[0], cell["high"].iloc[0]
    one, other = (cell[cell["block"] == b] for b in (first, second))
    if one.empty or other.empty:
        return nothing
    left, right = np.nonzero(_unit(one["vector"]) @ _unit(other["vector"]).T >= threshold)
    a, b = one.take(left), other.take(right)
    node_a, node_b = a["node"].to_numpy(), b["node"].to_numpy()
    home_a, home_b, here = a["home"].to_numpy(), b["home"].to_numpy(), cell["cell"].iloc[0]
    # Two vectors may meet in several cells. They count where the one with the smaller node is
    # filed if the other visits that cell, else where the other is filed.
    low_is_a = node_a < node_b
    low_home, high_home = np.where(low_is_a, home_a, home_b), np.where(low_is_a, home_b, home_a)
    high_visits = np.where(low_is_a, b["visits"].to_numpy(), a["visits"].to_numpy())
    visited = np.fromiter((h in v for h, v in zip(low_home, high_visits)), bool, len(low_home))
    counts = (node_a != node_b) & ((low_home == here) | ((high_home == here) & ~visited))
    if first == second:
        counts &= low_is_a
    node_a, node_b = node_a[counts], node_b[counts]
    if not len(node_a):
        return nothing
    nodes, places = np.unique(np.r_[node_a, node_b], return_inverse=True)
    i, j = places[: len(node_a)], places[len(node_a) :]
    links = np.bincount(i, b["copies"].to_numpy()[counts], len(nodes)) + np.bincount(j, a["copies"].to_numpy()[counts], len(nodes))
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
    return pd.DataFrame({"node": nodes, "links": links.astype(np.int64), "root": nodes[root]})


def link_vectors(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``id, n_links, component_id, kept`` per row of ``vectors``.

    Vectors with equal labels link if their cosine is ``threshold`` or more. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest id reachable by links, and ``kept``
    marks that row. Vectors that are null or zero, or have null or non-finite components, and rows
    with a null label or id link with nothing. Vectors of different length don't link. Ids are
    whole numbers; rows that repeat an id count as rows of their own, and share its component.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    distinct = rows.where(sound).groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()
    sizes = {r.length: r["count"] for r in distinct.groupBy(F.size("vector").alias("length")).count().collect()}
    centres = {}
    for length, count in sizes.items():
        sample = distinct.where(F.size("vector") == length).orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("vector").toPandas()
        centres[length] = spherical_kmeans(_unit(sample["vector"]), min(MOST_CELLS, -(-count // CELL), len(sample)))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                near = _unit(part["vector"]) @ centres[length].T
                part["home"] = near.argmax(1)
                part["visits"] = [np.flatnonzero(x >= x.max() - MARGIN).tolist() for x in near]
                yield part

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    filed = distinct.mapInPandas(
        file, f"label {kinds['label']}, vector {kinds['vector']}, node long, copies long, home int, visits array<int>"
    ).withColumn("cell", F.explode("visits")).withColumn("length", F.size("vector"))
    place = ["label", "length", "cell"]
    blocks = filed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = (
        filed.join(blocks, place).withColumn("block", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    )
    found = pairs.groupBy(*place, "low", "high").applyInPandas(
        lambda cell: _compare(cell, threshold), "node long, links long, root long"
    ).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (
        distinct.join(links, "node", "left").join(groups, "node", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    linked = rows.where(sound).join(nodes, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~sound).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
