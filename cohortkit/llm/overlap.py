"""Join of documents whose sets of word n-grams overlap (Jaccard similarity).

1. One pass over the texts hashes each document's distinct n-grams and derives a few
   band keys from their minima.  Documents with equal sets become one class.
2. Classes that share a band key are candidates.  A pair at the threshold shares none with
   a probability below one in a million, a closer pair more rarely.
3. Each class is first compared once, beside others of its most common band key and the
   first class there.  This joins most of a large group at a cost that grows with its size.
4. Only where a band key still holds unconnected classes, those outside the largest
   connected part are compared with all others of the key.

To compare classes, n-grams are hashed into groups and the counts per group are the points
of a packed R-tree.  The summed coordinate minima bound the overlap of two boxes or points
from above, so pairs that cannot reach the threshold are dropped without looking at their
n-grams; the others are verified exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.groups import Links, connected_components
from cohortkit.llm.storage import settle

BAND_ROWS = 5                 # minima in a band key
MISSED = 1e-6                 # chance that a pair at the threshold shares no band key
GROUPS = 256                  # coordinates of a count vector
LEAF = 32                     # points in a leaf of the tree
BLOCK_ROWS = 512              # documents that are compared together, or with as many others
MOST_SENT = 2_000_000         # candidates whose ids are sent to all tasks; more are joined by a shuffle
_MIX = np.uint64(0x9E3779B97F4A7C15)


def band_factors(percent: int) -> np.ndarray:
    """Odd factors that each put the n-grams in another order, one row for each band key
    that a similarity of ``percent`` takes."""
    bands = math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** BAND_ROWS))) if percent < 100 else 1
    return np.random.default_rng(7).integers(1, 2**63, (bands, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """Hashes of the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


_hashes = _WordHashes()


def shingles(text: bytes | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct ``n``-word sequences of a UTF-8 text.

    Only A-Z are lower-cased, and only ASCII white space separates words.  A text of
    fewer than ``n`` words gives one hash for the whole sequence, one without words none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ h[k : len(h) - width + 1 + k]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _band_keys(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(factors.size, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(grams), 2048):
        np.minimum(least, (factors.reshape(-1, 1) * grams[None, k : k + 2048]).min(axis=1), out=least)
    keys = np.arange(len(factors), dtype=np.uint64)
    for column in least.reshape(factors.shape).T:
        keys = (keys ^ column) * _MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _signatures(n: int, percent: int):
    factors = band_factors(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column(1):
                grams = shingles(text.as_py(), n)
                sizes.append(len(grams))
                keys.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
                bands.append(_band_keys(grams, factors) if len(grams) else np.empty(0, np.int64))
            ends = np.cumsum([0, *map(len, bands)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands or [[]]).astype(np.int64)))],
                ["doc_id", "n_shingles", "set_key", "bands"])
    return run


def linked_roots(sets: list[np.ndarray], percent: int, sides: np.ndarray) -> np.ndarray:
    """Root of each set after linking all pairs with 100 * overlap >= percent * union.

    Pairs are compared when their ``sides`` differ or all sides are equal.  Sets are
    packed by size and leading counts into leaves; a leaf's upper corner and smallest
    size bound the overlap of everything below it.
    """
    links, sizes = Links(len(sets)), np.array([len(s) for s in sets])
    counts = np.stack([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets]).astype(np.int32)
    order = np.lexsort((counts[:, 1], counts[:, 0], np.log2(sizes).astype(int)))
    leaves = [order[k : k + LEAF] for k in range(0, len(order), LEAF)]
    upper = np.stack([counts[leaf].max(axis=0) for leaf in leaves])
    least = np.array([sizes[leaf].min() for leaf in leaves])
    split = len(np.unique(sides)) > 1
    for a, leaf in enumerate(leaves):
        bound = np.minimum(upper[a], upper[a:]).sum(axis=1)
        for b in a + np.flatnonzero(bound * (100 + percent) >= percent * (least[a] + least[a:])):
            other = leaves[b]
            bound_pairs = np.minimum(counts[leaf][:, None], counts[other][None]).sum(axis=2)
            near = bound_pairs * (100 + percent) >= percent * (sizes[leaf][:, None] + sizes[other][None])
            if split:
                near &= sides[leaf][:, None] != sides[other][None]
            for i, j in zip(*np.nonzero(near)):
                i, j = int(leaf[i]), int(other[j])
                if i == j or links.root(i) == links.root(j):
                    continue
                both = np.concatenate((sets[i], sets[j]))
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                if shared * (100 + percent) >= percent * len(both):
                    links.join(i, j)
    return links.roots()


def _chunk(chunks: str) -> Column:
    return F.expr(f"cast(pmod(xxhash64(node), {chunks}) as int)")


def home_blocks(members: DataFrame, rows: int) -> DataFrame:
    """Each node of ``members`` (``node``, ``cell``, ``size``, ``hub``) in one block.

    A node goes to its largest cell.  Large cells are cut into blocks of about ``rows``
    nodes, and the cell's hub joins every block, so that copies of it connect across
    blocks.  Returns ``node``, ``cell``, ``left``, ``right`` and ``side``.
    """
    homes = members.groupBy("node").agg(F.max_by(F.struct("cell", "size", "hub"), F.struct("size", "cell")).alias("home"))
    own = homes.select("node", "home.cell", "home.hub", _chunk(f"ceil(home.size / {rows})").alias("left"))
    hubs = own.groupBy("cell", "left").agg(F.min("hub").alias("node"))
    return own.select("node", "cell", "left").unionByName(hubs).distinct().withColumns({"right": F.lit(0), "side": F.lit(0)})


def open_blocks(members: DataFrame, blocks: DataFrame, parts: DataFrame, rows: int) -> DataFrame:
    """The comparisons that are left after those of ``home_blocks``.

    ``parts`` has the connected part (``component``) of nodes.  In a cell with several
    parts, the nodes outside the largest one (side 0) meet all nodes (side 1) in blocks of
    about ``rows`` nodes of each side.  Cells that were one block before are left out.
    """
    held = members.join(blocks.select("node", "cell", F.lit(True).alias("met")), ["node", "cell"], "left").join(
        parts, "node", "left").select("node", "cell", "met", F.coalesce("component", "node").alias("part"))
    counts = held.groupBy("cell", "part").agg(F.count("*").alias("n"), F.count("met").alias("met"))
    cells = counts.groupBy("cell").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("size"), F.sum("met").alias("met"),
        (F.sum("n") - F.max("n")).alias("few")).where(f"few > 0 and (met < size or size > {rows})").select(
        "cell", "main", F.ceil(F.col("few") / rows).cast("int").alias("lefts"), F.ceil(F.col("size") / rows).cast("int").alias("rights"))
    laid = held.join(cells, "cell")
    few = laid.where("part <> main").select(
        "node", "cell", _chunk("lefts").alias("left"), F.explode(F.expr("sequence(0, rights - 1)")).alias("right"), F.lit(0).alias("side"))
    return few.unionByName(laid.select(
        "node", "cell", F.explode(F.expr("sequence(0, lefts - 1)")).alias("left"), _chunk("rights").alias("right"), F.lit(1).alias("side")))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies of every document.

    Two documents link when ``100 * shared n-grams >= percent * all their n-grams``.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct n-grams)
    and ``component_id``, the smallest ``doc_id`` reachable over links, itself included.

    NULL, empty and blank texts have no n-grams and link with nothing.  Rows that repeat
    a ``doc_id`` count as one document with several texts.  A row without ``doc_id``
    links with nothing and has a NULL component.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = settle(texts.mapInArrow(_signatures(n, percent), "doc_id long, n_shingles long, set_key binary, bands array<long>"),
                    "overlap-signatures")
    classes = settle(signed.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "overlap-classes")

    cells = classes.select("node", F.explode("bands").alias("cell"))
    shared = cells.groupBy("cell").agg(
        F.count("*").alias("size"), F.min("node").alias("hub"), F.bit_xor(F.xxhash64("node")).alias("nodes")).where("size > 1")
    shared = shared.groupBy("size", "hub", "nodes").agg(F.min("cell").alias("cell")).drop("nodes")  # equal cells once
    members = settle(cells.join(shared, "cell"), "overlap-members")

    # Only candidates' texts are looked at again.  Reading them out once spares the others a shuffle.
    nodes = members.select("node").distinct()
    few = nodes.count() <= MOST_SENT
    candidates = settle(texts.withColumnRenamed("doc_id", "node").join(F.broadcast(nodes) if few else nodes, "node"), "overlap-texts")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sets = [shingles(t, n) for t in block["text"]]
        full = [k for k, grams in enumerate(sets) if len(grams)]
        nodes = block["node"].to_numpy()[full]
        roots = linked_roots([sets[k] for k in full], percent, block["side"].to_numpy()[full])
        return pd.DataFrame({"a": nodes, "b": nodes[roots]})

    def linked(blocks: DataFrame) -> DataFrame:
        return blocks.join(candidates, "node").groupBy("cell", "left", "right").applyInPandas(
            compare, "a long, b long").where("a <> b")

    first = settle(home_blocks(members, BLOCK_ROWS), "overlap-blocks")
    parts = connected_components(linked(first))
    rest = linked(open_blocks(members, first, parts, BLOCK_ROWS))
    components = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest))
    return signed.join(classes.select("set_key", "node"), "set_key", "left").join(components, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
        .alias("component_id"))
