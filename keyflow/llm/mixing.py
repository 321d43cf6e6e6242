"""Mix document sources to target weights.

Each source's documents are dealt by hash into permuted blocks, :data:`BLOCKS` a source. A source's
share of the mix is a quota of whole blocks, taken in permuted order, pass after pass, and the rest
of one more block, so the words taken meet the target exactly. A splitting tree deals the quotas to
output shards: at every node the two halves get a multivariate hypergeometric split of the blocks,
as if a shuffled stack of all blocks were cut in the middle. So every shard holds the right mix but
for chance, blocks are disjoint, and no step sorts more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 256
#: Runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """``source, source_size, target`` from ``sizes (source, source_size)``.

    Sources in code point order, null last, have the ``weights`` in turn and divide ``share`` of
    all words. No target exceeds ``repeats`` times its source; what is over goes to the others by
    weight. That is water filling: with sources sorted by size per weight, those filled first are
    full, and the others have what remains in proportion to their weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    fill = Window.orderBy("room", "rank")
    every = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("rank") % len(weights) + 1)
    return (
        sizes.withColumn("rank", F.row_number().over(order) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", repeats * F.col("source_size"))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumns({
            "capped_before": F.sum("cap").over(fill) - F.col("cap"),
            "weight_left": F.sum("weight").over(every) - F.sum("weight").over(fill) + F.col("weight"),
            "total": share * F.sum("source_size").over(every),
        })
        .withColumn("level", (F.col("total") - F.col("capped_before")) / F.col("weight_left"))
        # The first source with room for the level sets it for all after it. The level falls from
        # there on, so that is the highest level that has room.
        .withColumn("final_level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(every))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.coalesce("final_level", F.col("room"))).alias("target"))
    )


def _order(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.col(id_col), F.lit(seed))


def _quotas(rows: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Per block of ``rows (source, block, size)``: full passes, and words of the last, partial one."""
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, share, repeats)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    goal = F.round("target").cast("long")
    left = goal - F.col("passes") * F.col("source_size") - F.col("before")
    return (
        blocks.withColumn("before", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("rest", F.greatest(F.lit(0), F.least("block_size", left)))
        .select(
            F.col("source").alias("s"), F.col("block").alias("b"), "source_size", "target", "passes", "rest",
            ((F.col("rest") > 0) & (F.col("rest") < F.col("block_size"))).alias("in_part"),
        )
    )


def _draws() -> Column:
    """How often a block is drawn, the last, partial pass included."""
    return F.col("passes") + F.when(F.col("rest") > 0, 1).otherwise(0)


def _in_block(source: str = "source", block: str = "block") -> Column:
    return F.col(source).eqNullSafe(F.col("s")) & (F.col(block) == F.col("b"))


def _rows(docs: DataFrame, id_col: str, source_col: str, text_col: str, seed: int) -> DataFrame:
    order = F.xxhash64(F.col(id_col), F.lit(seed))
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        order.alias("order"), F.pmod(order, F.lit(BLOCKS)).cast("int").alias("block"),
    )


def _cut(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Words ``extra`` that the last pass takes from each document of a block taken in part."""
    within = Window.partitionBy("source", "block").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.coalesce(F.sum("size").over(within), F.lit(0))
    return rows.join(quotas.where("in_part"), _in_block()).withColumn("extra", F.greatest(F.lit(0), F.least("size", left)))


def plan_mix(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: float = 2, seed: int = 17, shards: int = 64,
) -> DataFrame:
    """``id, source, size, source_size, target, taken`` per row of ``docs``.

    ``taken`` is the number of words that all shards together take from the row, with repeats; it never exceeds
    ``repeats`` times its ``size``. The result depends on the rows and ``seed`` only. Null texts
    have no words, null sources form a source of their own, and rows that repeat an id are each
    taken.
    """
    rows = _rows(docs, id_col, source_col, text_col, seed)
    quotas = _quotas(rows, weights, share, repeats).checkpoint()
    dealt = deal_blocks(quotas.withColumn("draws", _draws()), shards, seed).groupBy(F.col("s").alias("s2"), F.col("b").alias("b2")).count()
    # The last draw of a block taken in part is the one that is cut.
    drawn = quotas.join(dealt, F.col("s").eqNullSafe(F.col("s2")) & (F.col("b") == F.col("b2")), "left").withColumn(
        "passes", F.coalesce("count", F.lit(0)) - F.col("in_part").cast("int")
    ).select(quotas.columns)
    whole = rows.join(drawn.where("not in_part"), _in_block()).withColumn("extra", F.lit(0))
    return whole.unionByName(_cut(rows, drawn)).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.col("extra")).cast("long").alias("taken"),
    )


def deal_blocks(drawn: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Deal block draws to ``shards`` (a power of two): ``s, b, pass, shard``.

    ``drawn`` has a source ``s``, block ``b`` and number of ``draws`` a row: :data:`BLOCKS` rows a
    source at most, however many documents there are. Each level of the tree gives one bit of the
    shard: a node's draws are put in random order and cut in the middle, which splits all sources'
    quotas by a multivariate hypergeometric draw.
    """
    levels = shards.bit_length() - 1
    if shards != 1 << levels:
        raise ValueError("the number of shards must be a power of two")
    dealt = drawn.where("draws > 0").select("s", "b", F.explode(F.sequence(F.lit(1), "draws")).alias("pass"), F.lit(0).alias("shard"))
    for level in range(levels):
        chance = F.xxhash64("s", "b", "pass", F.lit(seed), F.lit(level))
        place = F.row_number().over(Window.partitionBy("shard").orderBy(chance, "s", "b", "pass"))
        half = F.count("*").over(Window.partitionBy("shard")) / 2
        dealt = dealt.withColumn("bit", (place > half).cast("int")).select(
            "s", "b", "pass", (F.col("shard") * 2 + F.col("bit")).alias("shard")
        )
    return dealt


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", shards: int = 64,
    weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: float = 2, seed: int = 17,
) -> DataFrame:
    """The mixed documents, each as often as the mix takes it, in shards and shuffled within them.

    Keeps the columns of ``docs`` and adds ``shard``. A document at the end of a source's quota is
    cut after the last word taken; those that aren't taken, and those without words, are left out.
    """
    rows = _rows(docs, id_col, source_col, text_col, seed)
    quotas = _quotas(rows, weights, share, repeats).checkpoint()
    dealt = deal_blocks(quotas.withColumn("draws", _draws()), shards, seed)
    last = quotas.where("in_part").select(F.col("s").alias("s2"), F.col("b").alias("b2"), (F.col("passes") + 1).alias("last"))
    dealt = dealt.join(last, F.col("s").eqNullSafe(F.col("s2")) & (F.col("b") == F.col("b2")) & (F.col("pass") == F.col("last")), "left").select(
        F.col("s"), "b", F.col("pass").alias("_pass"), F.col("shard").alias("_shard"), F.col("last").isNotNull().alias("_partial")
    )
    # A block taken in part holds few of a source's documents, so this table is small.
    cut = _cut(rows, quotas).groupBy(F.col("id").alias("_id")).agg(F.max("extra").alias("_extra"))
    placed = docs.drop("shard").withColumn("_block", F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(BLOCKS)).cast("int")).join(
        dealt, _in_block(source_col, "_block")
    )
    words = F.regexp_extract_all(text_col, F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    tail = (
        placed.where("_partial").join(cut, F.col(id_col).eqNullSafe(F.col("_id"))).where("_extra > 0")
        .withColumn(text_col, F.array_join(F.slice(words, F.lit(1), F.col("_extra").cast("int")), ""))
    )
    kept = [c for c in docs.columns if c != "shard"] + ["_pass", "_shard"]
    return (
        placed.where(~F.col("_partial")).where(F.regexp_like(text_col, F.lit(WORD))).select(*kept)
        .union(tail.select(*kept))
        .repartition("_shard")
        .sortWithinPartitions("_shard", F.xxhash64(id_col, "_pass", F.lit(seed + 1)))
        .withColumn("shard", F.col("_shard")).drop("_pass", "_shard")
    )
