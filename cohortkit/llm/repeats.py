"""Stretches of text that repeat the same words over and over, and texts without them.

A stretch of period q that lasts at least four periods holds, for the power of two B with
B <= q < 2B, an aligned block of B words that comes again q words later.  So at each scale
B, blocks are compared with all places B to 2B - 1 words on.  The squared differences of
word numbers, summed over a block, are a convolution; a number-theoretic transform finds
them in whole numbers, and zero means that the block comes again there.  The distances
found are then extended word by word as far as they hold.

Blocks are only compared if each word in and after them comes again soon enough, which few
blocks of ordinary text pass and no block of a repeated stretch fails.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMES, LEAST = 4, 6          # periods and words that a stretch lasts at least
PRIME, ROOT = 2013265921, 31  # 15 * 2**27 + 1 and a generator of its units
BATCH_BYTES = 1 << 19        # of texts that are searched together
AT_ONCE = 1 << 19            # words of blocks that are transformed together
SCHEMA = "doc_id long, n_words long, repeats array<struct<start:long,length:long,period:long>>, collapsed binary"


@lru_cache(maxsize=64)
def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    if inverse:
        root = pow(root, PRIME - 2, PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate((powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)))
    return powers


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; its result, and what ``inverse`` takes, is in
    bit-reversed order."""
    prime, (m, n) = np.uint64(PRIME), rows.shape
    halves = [1 << k for k in range(n.bit_length() - 1)]
    for half in halves if inverse else halves[::-1]:
        pairs = rows.reshape(m, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        if inverse:
            b = b * _powers(half, True) % prime
        less = (a + prime - b) % prime
        rows = np.stack(((a + b) % prime, less if inverse else less * _powers(half, False) % prime), axis=2).reshape(m, n)
    return rows * np.uint64(pow(n, PRIME - 2, PRIME)) % prime if inverse else rows


def block_distances(words: np.ndarray, starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Where blocks come again: pairs of a block's start and a distance from ``size`` to
    ``2 * size - 1``, in order of distance within each group of blocks.

    The sums are taken modulo a prime, so a rare pair may not hold, but none is missed."""
    prime, step = np.uint64(PRIME), max(1, AT_ONCE // size)
    padded = np.append(words, np.zeros(3 * size, np.uint64)) % prime
    for k in range(0, len(starts), step):
        own = starts[k : k + step, None]
        block, after = padded[own + np.arange(size)], padded[own + np.arange(size, 3 * size)]
        flipped = np.zeros_like(after)
        flipped[:, :size] = block[:, ::-1]
        products = _transform(_transform(flipped) * _transform(after) % prime, inverse=True)[:, size - 1 : 2 * size - 1]
        squares = np.zeros((len(own), 2 * size + 1), np.uint64)
        np.cumsum(after * after % prime, axis=1, out=squares[:, 1:])
        own_squares = (block * block % prime).sum(axis=1, dtype=np.uint64)[:, None]
        sums = own_squares + squares[:, size : 2 * size] - squares[:, :size]
        distance, row = np.nonzero((sums % prime == np.uint64(2) * products % prime).T)
        yield from zip(own[row, 0].tolist(), (distance + size).tolist())


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words of ``a`` and ``b`` are equal."""
    most, done, step = min(len(a), len(b)), 0, 32
    a, b = a[:most], b[:most]
    while done < most:
        unlike = np.flatnonzero(a[done : done + step] != b[done : done + step])
        if len(unlike):
            return done + int(unlike[0])
        done, step = done + step, 2 * step
    return most


def find_repeats(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every repeated stretch of ``words`` (numbers).

    A stretch can't be extended on either side, and is at least four periods and six words
    long.  ``longest`` bounds its length, if known.  Ordered by start, then period.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    gap = np.full(n, n)  # to the same word's next place
    gap[order[again]] = order[again + 1] - order[again]
    words = words.astype(np.uint64)
    covered = np.zeros(n, np.int64)  # where the stretch around a word ends, of those with a smaller period
    found: dict[tuple[int, int], int] = {}
    size = 1
    while TIMES * size <= (longest or n):
        late = np.concatenate(([0], np.cumsum(gap >= 2 * size)))
        starts = np.arange(0, n - 2 * size + 1, size)
        starts = starts[(late[starts + 2 * size] == late[starts]) & (covered[starts] < starts + 3 * size - 1)]
        held: dict[int, int] = {}  # where the last stretch with a distance ends
        new = []
        for start, distance in block_distances(words, starts, size):
            if covered[start] >= start + size + distance or held.get(distance, 0) >= start + size:
                continue
            ahead = _alike(words[start:], words[start + distance :])
            back = _alike(words[:start][::-1], words[: start + distance][::-1])
            held[distance] = max(held.get(distance, 0), start + ahead)
            key = start - back, back + ahead + distance
            if key[1] >= max(LEAST, TIMES * distance) and found.setdefault(key, distance) == distance:
                new.append(key)
        for start, length in new:
            np.maximum(covered[start : start + length], start + length, out=covered[start : start + length])
        size *= 2
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _searched(ids: list, texts: list[bytes]) -> pa.RecordBatch:
    """The result rows of some documents, whose words are searched as one sequence."""
    split = [text.split() for text in texts]
    numbers: dict[bytes, int] = {}
    ends = np.cumsum([0, *(len(own) + 1 for own in split)])
    words = np.empty(int(ends[-1]), np.int64)
    apart = count(-1, -1)
    for own, start in zip(split, ends.tolist()):
        words[start : start + len(own)] = [numbers.setdefault(word, len(numbers)) for word in own]
        words[start + len(own)] = next(apart)
    words[words < 0] = len(numbers) - 1 - words[words < 0]  # a number of its own after each document
    repeats = find_repeats(words, int(np.diff(ends).max()) - 1)
    starts, lengths, periods = (np.array([r[k] for r in repeats], np.int64) for k in range(3))
    doc = np.searchsorted(ends, starts, "right") - 1
    for d in np.unique(doc).tolist():
        keep = np.ones(len(split[d]), bool)
        for k in np.flatnonzero(doc == d):
            at = starts[k] - ends[d]
            keep[at + periods[k] : at + lengths[k]] = False
        split[d] = [split[d][i] for i in np.flatnonzero(keep)]
    rows = pa.StructArray.from_arrays([pa.array(starts - ends[doc]), pa.array(lengths), pa.array(periods)], ["start", "length", "period"])
    offsets = pa.array(np.searchsorted(doc, np.arange(len(ids) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(np.diff(ends) - 1), pa.ListArray.from_arrays(offsets, rows), pa.array([b" ".join(own) for own in split], pa.binary())],
        ["doc_id", "n_words", "repeats", "collapsed"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The repeated stretches of every document, and its text without the repetitions.

    Words are separated by ASCII white space and compared exactly.  Returns one row per row
    of ``docs``: ``doc_id``, ``n_words``, ``repeats`` (``start``, ``length`` and smallest
    ``period`` of each stretch, in words, ordered by start and period) and ``collapsed``,
    the words joined by one space, where each stretch is cut down to its first period.

    NULL, empty and blank texts have no words and an empty ``collapsed``.  Repeated rows
    and rows without ``doc_id`` count each.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size > BATCH_BYTES:
                    yield _searched(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield _searched(ids, texts)

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SCHEMA)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def summarise_repeats(found: DataFrame) -> DataFrame:
    """One line per document of ``repeated_stretches``, to report and compare results.

    ``n_runs`` stretches; ``start``, ``length``, ``period`` and ``exponent_milli`` (periods in
    thousandths, rounded down) of the one with the most periods, of equal ones the first with
    the smallest period; SHA-256 digests of all stretches and of the collapsed text.
    """
    more = F.array_sort("repeats", lambda a, b: F.when(a["length"] * b["period"] != b["length"] * a["period"],
                        F.when(a["length"] * b["period"] > b["length"] * a["period"], -1).otherwise(1))
                        .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                        .otherwise(F.signum(a["period"] - b["period"]).cast("int")))
    lines = F.array_join(F.transform("repeats", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return found.select("doc_id", F.size("repeats").cast("long").alias("n_runs"), F.get(more, F.lit(0)).alias("most"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
