"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Normalised vectors are projected on Gaussian directions, shifted, and cut into intervals;
the intervals of several projections form a bucket, in several tables.  Vectors that meet
in a bucket form candidate clusters, in which every pair's exact cosine is computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.groups import connected_components, pair_blocks
from cohortkit.llm.storage import settle

WIDTH = 1.2            # of an interval; unit vectors at right angles are 1.41 apart
MISSED = 1e-6          # chance that a pair at the threshold meets in no table
BLOCK_ROWS = 1024      # vectors in half a block


def meeting_chance(distance: float) -> float:
    """Chance that two vectors this far apart fall into one interval of a projection."""
    r = WIDTH / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(rows: int, cosine: float) -> tuple[int, int]:
    """Projections per table and tables for ``rows`` vectors: so many projections that a
    vector meets hardly any unrelated one, and so many tables that near ones are found."""
    near, far = meeting_chance(math.sqrt(2 - 2 * cosine)), meeting_chance(math.sqrt(2))
    projections = math.ceil(math.log(500 * max(rows, 10)) / -math.log(far))
    return projections, math.ceil(math.log(MISSED) / math.log(1 - near**projections))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _buckets(projections: int, tables: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["embedding"].map(len)):
                random = np.random.default_rng([11, width])
                directions = random.standard_normal((width, projections * tables))
                shift = random.uniform(0, WIDTH, projections * tables)
                factors = random.integers(1, 2**62, (tables, projections), dtype=np.int64)
                cells = np.floor((_unit(part["embedding"]) @ directions + shift) / WIDTH).astype(np.int64)
                keys = (cells.reshape(len(part), tables, projections) * factors).sum(axis=2)
                keys = keys * 31 + np.arange(tables)
                yield pd.DataFrame({"node": part["node"], "label": part["label"], "cells": list(keys)})
    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Near copies among ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors link when their labels are equal and their cosine, in double precision, is
    at least ``cosine``.  Returns one row per row of ``vectors``: ``vec_id``, ``n_links``
    (other vectors linked), ``component_id`` (the smallest ``vec_id`` reachable, itself
    included) and ``kept`` (whether it is that one).

    Vectors link with nothing if the label or vector is NULL, or if the vector is empty,
    zero, or holds NULL or non-finite numbers, and so do vectors of different lengths.  A
    repeated row counts as another vector.  Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").withColumns({
        "one": F.when(usable, F.xxhash64("label", "embedding")), "two": F.when(usable, F.xxhash64("embedding", "label"))})
    classes = settle(rows.where("one is not null").groupBy("one", "two").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").cast("string").alias("label"),
        F.first("embedding").alias("embedding")), "vector-classes")

    plan = table_plan(classes.count(), cosine)
    cells = classes.select("node", "label", "embedding").mapInPandas(
        _buckets(*plan), "node long, label string, cells array<long>").select("node", "label", F.explode("cells").alias("cell"))
    cells = settle(cells, "vector-cells")
    shared = cells.groupBy("label", "cell").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    clusters = connected_components(cells.join(shared, ["label", "cell"]).select(F.col("node").alias("a"), "b"))
    blocks = pair_blocks(clusters.select("node", F.col("component").alias("cluster")), BLOCK_ROWS)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        nodes, copies, chunk = (block[c].to_numpy() for c in ("node", "copies", "chunk"))
        lengths, labels = block["embedding"].map(len).to_numpy(), pd.factorize(block["label"])[0]
        near = np.zeros((len(block), len(block)), bool)
        for width in np.unique(lengths):
            own = np.flatnonzero(lengths == width)
            x = _unit(block["embedding"].iloc[own])
            near[np.ix_(own, own)] = x @ x.T >= cosine
        near &= labels[:, None] == labels
        np.fill_diagonal(near, False)
        if block["left"].iloc[0] != block["right"].iloc[0]:
            near &= chunk[:, None] != chunk
        roots = np.arange(len(block))  # the least linked row, until nothing changes
        while True:
            least = np.minimum(roots, np.where(near, roots, len(block)).min(axis=1))
            if (least == roots).all():
                break
            roots = least
        return pd.DataFrame({"a": nodes, "b": nodes[roots], "links": near @ copies})

    links = settle(blocks.join(classes.select("node", "copies", "label", "embedding"), "node").groupBy(
        "cluster", "left", "right").applyInPandas(compare, "a long, b long, links long"), "vector-links")
    components = connected_components(links.select("a", "b"))
    found = classes.select("one", "two", "node", "copies").join(
        links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left").join(components, "node", "left")
    component = F.coalesce("component", "node", "vec_id")
    return rows.drop("label", "embedding").join(found, ["one", "two"], "left").select(
        "vec_id", F.coalesce(F.col("links"), F.lit(0)).alias("n_links_other"), F.coalesce("copies", F.lit(1)).alias("copies"),
        component.alias("component_id")).select(
        "vec_id", (F.col("n_links_other") + F.col("copies") - 1).alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))
