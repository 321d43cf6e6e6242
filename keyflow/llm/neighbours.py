"""Pair every row with its successor in key order, without bringing all rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_blocks(docs: DataFrame, key: str, blocks: int) -> DataFrame:
    """Cut ``docs`` into ranges of ``key`` and lend each range the first row of the next one.

    Adds ``_block`` and ``_lent``. In ``(_block, _lent, key)`` order, every row but a range's lent
    one is followed by its successor; the last range is lent the first row of all. Only the range
    bounds, one value a block, pass through the driver. Keys are distinct whole numbers.
    """
    keys = docs.select(key).where(F.col(key).isNotNull())
    cuts = sorted(set(keys.approxQuantile(key, [i / blocks for i in range(1, blocks)], 0.2 / blocks)))
    block = F.lit(0)
    for cut in cuts:
        block = block + (F.col(key) > cut).cast("int")
    if cuts:
        # A search in the sorted bounds; adding up comparisons would take a term for each.
        bounds = F.lit([float(c) for c in cuts])
        block = F.size(F.filter(bounds, lambda c: F.col(key) > c))
    placed = docs.withColumn("_block", block.cast("int"))
    firsts = sorted(tuple(r) for r in placed.groupBy("_block").agg(F.min(key)).collect() if r[1] is not None)
    receiver = {firsts[i][1]: firsts[i - 1][0] for i in range(len(firsts))}
    rows = placed.withColumn("_lent", F.lit(False))
    if not receiver:
        return rows
    to = F.create_map(*[F.lit(x) for pair in receiver.items() for x in pair])
    lent = docs.where(F.col(key).isin(list(receiver))).withColumns({"_block": F.element_at(to, F.col(key)), "_lent": F.lit(True)})
    return rows.union(lent)
