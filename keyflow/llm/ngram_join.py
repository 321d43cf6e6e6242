"""Near-duplicate texts by the Jaccard similarity of their word shingles.

The join works on parity sketches. A sketch deals a text's shingles into segments by hash and
keeps, per segment, the XOR of the shingles in it. One shingle that only one of two texts has
changes one segment at most, so the number of differing segments never exceeds the size of the
symmetric difference, and two similar texts agree in the other segments. Texts are looked up by
pairs of segments, each filled one with the next. Similar texts agree in a quarter of these pairs or
so, while texts that share nothing but a passage agree in few.

Sketches are comparable only if both texts use as many segments, so texts are dealt into size
bands that double; a text close above a band's lower end also takes part in the band below, which
brings every pair of sizes within the similarity's ratio together in some band. Bands of long
texts keep a fixed number of segments, :data:`SEGMENTS`.

Pairs are then verified on their whole shingle sets. Texts with equal sets count as one node
throughout, so exact copies cost nothing. Each bucket is led by the node whose other buckets are
fullest, as a rule the text that a group's members were made from. Each node is first compared with
the leader it meets most often, which joins a group of any size with one comparison a member.
Buckets that hold several groups even then are compared whole: their nodes are dealt into blocks of
bounded size, and each pair of blocks is one matrix product, so a crowded bucket is spread over many
tasks. Of the similar pairs, only links that join groups leave a task, so the pairs of a bucket are
never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.batches import small
from keyflow.llm.components import connected_components
from keyflow.llm.shingles import mix, shingle_set

SEGMENTS = 80
#: Bands below this many shingles use so many segments that nearly every shingle has its own.
SMALL_BAND, SMALL_SEGMENTS = 64, 256
#: Of a text's keys, one in so many, the most frequent ones, isn't looked up: similar texts agree in
#: more keys than that, while unrelated texts that share a passage rarely do.
COMMON_SHARE = 20
#: Nodes and shingles in a block, about, and shingles that a matrix product covers at a time.
BLOCK, BLOCK_SHINGLES, COLUMNS = 1500, 500_000, 4096


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of one text: hashes of (band, segment, parity) of two segments that follow each other.

    Empty segments are passed over, and the last ones are followed by the first.
    """
    size = len(shingles)
    if not size:
        return np.zeros(0, dtype=np.int64)
    top = size.bit_length() - 1
    bands = [top, top - 1] if top and 3 * size < 4 << top else [top]
    keys = [np.zeros(0, np.uint64)]
    for band in bands:
        small = 1 << band < SMALL_BAND
        among = SMALL_SEGMENTS if small else max(SEGMENTS, int(0.89 * (1 << band)))
        # The segment comes from the upper half of the hash, so that it is uniform for any count.
        segment = ((shingles >> np.uint64(32)) * np.uint64(among)) >> np.uint64(32)
        kept = segment < np.uint64(SMALL_SEGMENTS if small else SEGMENTS)
        segment, values = segment[kept], shingles[kept]
        # The shingles are sorted, and the segment follows their upper half, so segments are runs.
        if len(segment):
            starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
            parity = np.bitwise_xor.reduceat(values, starts)
            one = mix(parity + segment[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band + 1))
            keys.append(mix(one + np.roll(one, -1) * np.uint64(3)))
    return np.unique(np.concatenate(keys)).view(np.int64)


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """``id, n_shingles, node, keys`` per row of ``docs (id, text)``; no node without words."""
    kind = docs.schema["id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sizes, nodes, sketches = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                nodes.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else None)
                sketches.append(sketch(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))],
                ["id", "n_shingles", "node", "keys"],
            )

    return docs.mapInArrow(work, f"id {kind}, n_shingles long, node long, keys array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``node, shingles`` per row of ``docs (text)`` with words.

    32 of a shingle's 64 bits are kept, to halve what is shuffled: within one pair of texts, two
    different shingles coincide about once in a million pairs of 100 differing shingles.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            nodes, sets = [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                if len(shingles):
                    nodes.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                    sets.append(shingles.astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int32()))], ["node", "shingles"]
            )

    return docs.mapInArrow(work, "node long, shingles array<int>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets overlap by ``percent`` of their union or more."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - F.col("both")
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", "sa", "sb", both.alias("both"))
        .where(100 * F.col("both") >= percent * union)
        .select("a", "b")
    )


def _overlaps(shingles: pa.ListArray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets at ``one`` with those at ``other``."""
    _, column, uses = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(shingles)), shingles.value_lengths().to_numpy())
    shared = uses > 1
    kept = shared[column]
    row, column = row[kept], (np.cumsum(shared) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(one), len(other)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(shingles), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        holds[row[part], column[part] - start] = 1
        both += holds[one] @ holds[other].T
    return both


def _joining(rows: pa.RecordBatch, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Components of one pair of blocks that similar texts join, each with the smallest it is joined to."""
    block, low, high = (rows.column(c).to_numpy() for c in ("block", "low", "high"))
    one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
    names, component = np.unique(rows.column("component").to_numpy(), return_inverse=True)
    if len(names) < 2 or not len(one) or not len(other):
        return names[:0], names[:0]
    sizes = rows.column("shingles").value_lengths().to_numpy().astype(np.int64)
    both = _overlaps(rows.column("shingles"), one, other).astype(np.int64)
    similar = 100 * both >= percent * (sizes[one][:, None] + sizes[other] - both)
    i, j = np.nonzero(similar & (component[one][:, None] != component[other]))
    i, j = component[one[i]], component[other[j]]
    root, before = np.arange(len(names)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
    joined = root != np.arange(len(names))
    return names[joined], names[root[joined]]


def _compared_whole(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the components that similar texts join in any bucket of ``placed (key, node, component)``."""
    # Buckets with the same smallest node make one crowd. Those that hold nearly the same nodes, as a
    # common passage or a base text gives, mostly do, so their pairs are compared once or a few times.
    mixed = (
        placed.groupBy("key")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.min("node").alias("crowd"))
        .where("least < most")
    )
    members = (
        placed.join(mixed.select("key", "crowd"), "key").select("crowd", "node", "component").distinct()
        .join(sets.select("node", F.size("shingles").alias("size")), "node")
        .checkpoint()
    )
    blocks = members.groupBy("crowd").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    dealt = (
        members.join(blocks, "crowd")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("crowd", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "node", "component")
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in small(batches):
            rows = pa.concat_batches([held, batch]) if held else batch
            place = np.stack([rows.column(c).to_numpy() for c in ("crowd", "low", "high")])
            cuts = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(0)) + 1).tolist()]
            held = rows.slice(cuts[-1])
            links = [_joining(rows.slice(a, b - a), percent) for a, b in zip(cuts, cuts[1:])]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*links)], ["a", "b"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _joining(held, percent)], ["a", "b"])

    return (
        dealt.join(sets, "node")
        .repartition("crowd", "low", "high").sortWithinPartitions("crowd", "low", "high")
        .mapInArrow(work, "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Group documents connected by links between similar texts.

    Two documents link when their shingle sets' intersection is at least ``percent`` (75 or more)
    per cent of the union. Returns one row per input row: the id, ``n_shingles`` (size of its
    set) and ``component_id``, the smallest id reachable by links, itself included. A document
    without words links with nothing. Rows with a null id keep a null ``component_id`` and link
    nothing; rows that share an id share its group. Other columns are ignored.
    """
    if percent < 75:
        raise ValueError("the sketches are laid out for a similarity of 75 per cent or more")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles = _profiles(docs, width).checkpoint()
    known = profiles.where("id is not null and node is not null")

    keys = known.select(F.explode("keys").alias("key"), "node", F.size("keys").alias("n_keys"))
    shared = (
        keys.groupBy("key")
        .agg(F.min("node").alias("least"), F.max("node").alias("most"), F.count("*").alias("uses"))
        .where("least < most")
        .select("key", "uses")
    )
    rare_first = Window.partitionBy("node").orderBy(F.desc("uses"), "key")
    buckets = (
        keys.join(shared, "key")
        .distinct()
        .withColumn("rank", F.row_number().over(rare_first))
        .withColumn("weight", F.sum(F.log2("uses")).over(Window.partitionBy("node")))
        .where(F.col("rank") > F.floor(F.col("n_keys") / COMMON_SHARE))
        .select("key", "node", "weight")
        .checkpoint()
    )
    sets = (
        _sets(docs.where("id is not null").select("text"), width)
        .join(buckets.select("node").distinct(), "node", "left_semi")
        .groupBy("node").agg(F.first("shingles").alias("shingles"))
        .checkpoint()
    )

    leaders = buckets.groupBy("key").agg(F.max_by("node", F.struct("weight", "node")).alias("leader"))
    closest = (
        buckets.join(leaders, "key").where("node != leader")
        .groupBy("node", "leader").count()
        .groupBy("node").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
        .select(F.col("leader").alias("a"), F.col("node").alias("b"))
    )
    links = _linked(closest, sets, percent).checkpoint()
    first = connected_components(links)

    placed = buckets.join(first, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    groups = connected_components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_compared_whole(placed, sets, percent)))

    # Rows of one id belong together even if their texts differ; only then are ids edges, too.
    grouped = known.join(groups, "node", "left").select(
        "id", F.coalesce("component", "node").alias("component")
    )
    repeated = grouped.groupBy("id").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    merged = connected_components(repeated)
    final = grouped.join(merged.withColumnRenamed("component", "into"), F.col("component") == F.col("node"), "left").select(
        "id", F.coalesce("into", "component").alias("component")
    )
    smallest = final.groupBy("component").agg(F.min("id").alias("component_id"))
    named = final.distinct().join(smallest, "component").select("id", "component_id")
    return profiles.join(named, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without near copies: of each group, the rows with the smallest id stay.

    Rows with a null id stay. Rows that repeat an id are reduced to one. All columns are kept.
    """
    groups = near_duplicate_groups(docs, id_col, text_col).where(F.col(id_col).isNotNull())
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    kept = docs.join(dropped, id_col, "left_anti")
    repeats = groups.groupBy(id_col).count().where("count > 1").select(id_col)
    return kept.join(repeats, id_col, "left_anti").unionByName(
        kept.join(repeats, id_col, "left_semi").dropDuplicates([id_col])
    )
