"""Even shards of a corpus, with equal texts kept together.

Texts are ordered by a hash, and texts that share its leading bits form an atomic group;
there are 65,536 groups whatever the size of the corpus.  A binary search over shard
capacities, each checked by filling shards greedily in order, finds the smallest capacity
with which all groups fit, and the order is cut there.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.storage import free_name

GROUP_BITS = 16
ROWS_PER_CELL = 100_000    # rows that are numbered together


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``sizes`` fit into ``shards`` consecutive shards."""
    ends = list(accumulate(sizes, initial=0))

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
        return at == len(sizes)

    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_groups(sizes: list[int], shards: int) -> list[int]:
    """First group of every shard but the first.

    No shard exceeds the smallest capacity.  Within it, each cut lies as near as it can to
    an even split of what is left, so one huge group doesn't leave other shards empty.
    """
    capacity, ends = smallest_capacity(sizes, shards), list(accumulate(sizes, initial=0))
    latest = [len(sizes)]  # going back from the end: where the last k shards may begin at the earliest
    for _ in range(shards - 1):
        latest.append(bisect_left(ends, ends[latest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        aim = ends[at] + (ends[-1] - ends[at]) / left
        k = bisect_right(ends, aim) - 1
        k += k < len(sizes) and ends[k + 1] - aim < aim - ends[k]
        at = max(latest[left - 1], at, min(k, bisect_right(ends, ends[at] + capacity) - 1))
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus 8; a NULL text counts as empty.
    ``shard`` runs from 0, equal texts share one, and shard sizes are as equal as the
    groups allow.  ``slot`` numbers a shard's rows from 0 without gaps.  Every row stays,
    repeated ones too; columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    group, cell, before_cell, inside_cell = (free_name(docs, name) for name in ("_group", "_cell", "_before", "_inside"))
    sized = docs.withColumns({"size": F.octet_length(text).cast("long") + 8,
                              group: F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS)})
    sizes, rows = [0] * (1 << GROUP_BITS), 0
    for k, size, count in sized.groupBy(group).agg(F.sum("size"), F.count("*")).collect():
        sizes[k], rows = size, rows + count
    shard = sum((F.when(F.col(group) >= cut, 1).otherwise(0) for cut in cut_groups(sizes, shards)), F.lit(0))

    # Rows are numbered within cells of a shard and moved up by the rows of earlier cells.
    cells = max(1, rows // shards // ROWS_PER_CELL)
    placed = sized.withColumn("shard", shard).withColumn(cell, F.expr(f"cast(pmod(xxhash64(doc_id, size), {cells}) as int)"))
    counts = placed.groupBy("shard", cell).agg(F.count("*").alias("n"))
    before = counts.select("shard", cell, (F.sum("n").over(Window.partitionBy("shard").orderBy(cell)) - F.col("n"))
                           .alias(before_cell))
    inside = F.row_number().over(Window.partitionBy("shard", cell).orderBy("doc_id", "size")) - 1
    return placed.withColumn(inside_cell, inside).join(before, ["shard", cell]).withColumn(
        "slot", F.col(before_cell) + F.col(inside_cell)).select(
        *(c for c in docs.columns if c not in ("size", "shard", "slot")), "size", "shard", "slot")
