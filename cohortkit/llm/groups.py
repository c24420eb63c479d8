"""Groups of linked rows: connected components, and all-pairs comparison of a group
in blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (columns ``a``, ``b``, long).

    Returns ``node`` and ``component``, the smallest node reachable.  Alternates the
    large-star and small-star steps, which keep the edge count from growing and finish
    in a number of rounds that grows with the logarithm of the longest path.  Edges stay
    distributed; each round's result is written to the shared folder.  Self-loops and
    repeated edges do no harm; rows with a NULL end are ignored.
    """
    stars = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-edges")
    before = None
    while True:
        seen = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == before or not seen[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before = seen
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        stars = settle(small.union(least.select("a", "least")).distinct(), "component-edges")


def pair_blocks(members: DataFrame, rows: int) -> DataFrame:
    """Lay the members of each cluster out in blocks so that every pair meets once.

    ``members`` has ``node`` and ``cluster``.  A cluster is cut into chunks of about
    ``rows`` nodes, and each two chunks (and each chunk with itself) form a block, so no
    task holds more than two chunks however large the cluster is.  Returns ``node``,
    ``cluster``, ``left``, ``right`` (the block's chunks) and ``chunk`` (the node's own).
    """
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / rows).cast("int").alias("chunks")).where("chunks > 1")
    chunked = members.join(sizes, "cluster", "left").select(
        "node", "cluster", F.coalesce("chunks", F.lit(1)).alias("chunks")).withColumn(
        "chunk", F.expr("cast(pmod(xxhash64(node), chunks) as int)"))
    return chunked.withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)"))).select(
        "node", "cluster", F.least("chunk", "other").alias("left"), F.greatest("chunk", "other").alias("right"), "chunk")


class Links:
    """Which of ``n`` rows are connected so far (union-find with path halving)."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        return np.array([self.root(i) for i in range(len(self.parent))], dtype=np.int64)
