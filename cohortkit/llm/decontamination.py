"""Search for benchmark passages in training documents with an FM-index.

A task indexes its documents shard by shard: the words' suffix array, the words before each
suffix (the Burrows-Wheeler transform) as a wavelet matrix, and every eighth suffix
position.  All passages are then searched at once, from their last word to their first;
each step narrows the range of suffixes that begin with what has been read.  From the
suffixes left at the end, steps back through the text lead to a sampled position, which
tells where the passage is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import settle

SAMPLE = 8                        # every so many positions are kept
SHARD_WORDS = 1 << 19             # words in an index
SHARD_BYTES = 4 << 20             # of texts that are searched together
PART_BYTES = 8 << 20              # of benchmark texts that are sent to all tasks at a time
LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
SPANS = "array<struct<start:long,end:long>>"


def split_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, lower-cased, digits and non-ASCII characters."""
    return (text or b"").translate(LOWER).split()


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the sorted suffixes of ``symbols``, whose last one occurs nowhere else.

    A suffix's rank is the first place of those that begin alike, by two symbols at first.
    Only suffixes that still share a rank are sorted again, by twice as many symbols."""
    n = len(symbols)
    keys = symbols * (symbols.max() + 2) + np.append(symbols[1:] + 1, 0)
    suffixes, places, rank, known = np.argsort(keys, kind="stable"), np.arange(n), np.empty(n, np.int64), 2
    keys, own = keys[suffixes], suffixes
    while True:
        first = np.append(True, keys[1:] != keys[:-1])
        rank[own] = np.maximum.accumulate(np.where(first, places, 0))
        places = places[~(first & np.append(first[1:], True))]
        if not len(places):
            return suffixes
        own = suffixes[places]
        keys = rank[own] * n + rank[own + known]
        order = np.argsort(keys, kind="stable")
        keys, own, known = keys[order], own[order], 2 * known
        suffixes[places] = own


class WordIndex:
    """FM-index of a sequence of numbers that ends with its greatest, found nowhere else."""

    def __init__(self, symbols: np.ndarray):
        suffixes = suffix_array(symbols)
        self.sampled = np.where(suffixes % SAMPLE == 0, suffixes, -1)
        self.last = symbols[suffixes - 1]
        self.levels = []  # highest bit first: how many zero bits lie before each place
        left = self.last
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (left >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(~ones))))
            left = np.concatenate((left[~ones], left[ones]))
        every = np.arange(symbols.max() + 1)
        smaller = np.append(0, np.cumsum(np.bincount(symbols)))[:-1]
        self.shift = smaller - self._descend(every, np.zeros(len(every), np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, zeros in self.levels:
            places = np.where(symbols >> bit & 1, zeros[-1] + places - zeros[places], zeros[places])
        return places

    def step(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The first places of suffixes that begin with each symbol and go on like the one at
        each place, or a later one: the smaller symbols, and this one's rank there."""
        return self.shift[symbols] + self._descend(symbols, places)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each row of ``phrases``."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        open_ = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            low[open_], high[open_] = self.step(column[open_], low[open_]), self.step(column[open_], high[open_])
            open_ = open_[low[open_] < high[open_]]
        return low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Where the suffixes at ``places`` start."""
        found, open_, steps = np.empty(len(places), np.int64), np.arange(len(places)), 0
        while len(open_):
            at = self.sampled[places]
            found[open_[at >= 0]] = at[at >= 0] + steps
            open_, places, steps = open_[at < 0], places[at < 0], steps + 1
            places = self.step(self.last[places], places)
        return found


class Phrases:
    """The windows of benchmark items: distinct rows of word numbers, by length."""

    def __init__(self, items: list[tuple[str | None, bytes]], length: int):
        self.numbers: dict[bytes, int] = {}
        self.names = np.array([name for name, _ in items], object)
        windows: dict[int, list[np.ndarray]] = {}
        owners: dict[int, list[np.ndarray]] = {}
        for k, (_, text) in enumerate(items):
            own = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text)], np.int32)
            if len(own):
                rows = np.lib.stride_tricks.sliding_window_view(own, min(length, len(own)))
                windows.setdefault(rows.shape[1], []).append(rows)
                owners.setdefault(rows.shape[1], []).append(np.full(len(rows), k))
        self.groups = []  # windows, then the items of all windows in turn and where each one's begin
        for width, rows in windows.items():
            distinct, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
            order = np.argsort(which, kind="stable")
            edges = np.searchsorted(which[order], np.arange(len(distinct) + 1))
            self.groups.append((distinct, np.concatenate(owners[width])[order], edges))
        self.shortest, self.longest = min(windows, default=1), max(windows, default=1)

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Places in ``words`` where windows begin, their length, and an item for each place;
        a window of several items comes with each of them.

        Only runs of benchmark words that are long enough for a window are indexed."""
        edges = np.flatnonzero(np.diff(np.concatenate(([0], words > 0, [0]))))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        inside = np.zeros(len(words) + 1, np.int64)
        inside[starts[long]], inside[ends[long]] = 1, -1
        kept = np.flatnonzero(np.cumsum(inside)[:-1])
        apart = np.flatnonzero(np.diff(kept) > 1) + 1
        words, kept = np.insert(words[kept], apart, 0), np.insert(kept, apart, -1)
        for start in range(0, len(words), SHARD_WORDS):  # a window across an edge belongs to the shard it begins in
            index = WordIndex(np.append(words[start : start + SHARD_WORDS + self.longest - 1], len(self.numbers) + 1))
            for distinct, owners, edges in self.groups:
                low, high = index.search(distinct)
                which = np.repeat(np.arange(len(distinct)), high - low)
                at = index.locate(np.arange(len(which)) + np.repeat(high - np.cumsum(high - low), high - low))
                own = at < SHARD_WORDS
                at, which = kept[start + at[own]], which[own]
                many = edges[which + 1] - edges[which]
                item = owners[np.arange(many.sum()) + np.repeat(edges[which + 1] - np.cumsum(many), many)]
                yield np.repeat(at, many), distinct.shape[1], item


def _searched(phrases: Phrases, docs: list[tuple]) -> list[tuple]:
    """``docs`` (id, text, spans, items) with their number of words and more spans and items."""
    split = [split_words(text) for _, text, _, _ in docs]
    ends = np.cumsum([0, *(len(own) + 1 for own in split)])
    words = np.zeros(int(ends[-1]), np.int64)
    for own, start in zip(split, ends.tolist()):
        words[start : start + len(own)] = list(map(phrases.numbers.get, own, repeat(0)))
    hit = np.zeros(len(words) + 1, np.int64)
    for start, (_, _, spans, _) in zip(ends.tolist(), docs):
        for span in spans or []:
            hit[start + span["start"]] += 1
            hit[start + span["end"]] -= 1
    items = [set(names or []) for _, _, _, names in docs]
    for at, width, item in phrases.occurrences(words):
        np.add.at(hit, at, 1)
        np.add.at(hit, at + width, -1)
        for d, k in np.unique(np.stack((np.searchsorted(ends, at, "right") - 1, item)), axis=1).T.tolist():
            items[d].add(phrases.names[k])
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(hit) > 0))))
    first = np.searchsorted(edges[::2], ends)
    starts, stops = edges[::2].tolist(), edges[1::2].tolist()
    return [(doc_id, text, len(own), [{"start": starts[k] - at, "end": stops[k] - at} for k in range(a, b)], sorted(names - {None}))
            for (doc_id, text, _, _), own, names, at, a, b in zip(docs, split, items, ends.tolist(), first.tolist(), first[1:].tolist())]


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Where documents hold passages of benchmark items (``item_id``, ``text``).

    Every ``length`` consecutive words of an item are searched for; an item of fewer words
    as a whole.  Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``spans`` (the
    words within any such passage: ``start``, and ``end`` exclusive, merged and in order) and
    ``item_ids``, the items found as strings in order, each once.

    Documents and items with a NULL text or without words have no passages.  Repeated rows
    count each among documents, once among items.  An item without ``item_id`` is found but
    not listed.  Other columns are ignored.

    The benchmark is sent to all tasks in parts of bounded size; each further part takes
    another pass over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    parts = size // PART_BYTES + 1
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.lit(None).cast(SPANS).alias("spans"),
                        F.lit(None).cast("array<string>").alias("item_ids"))
    for part in range(parts):
        own = items.where(F.expr(f"pmod(xxhash64(item_id, text), {parts}) = {part}")).collect()
        found = _search(found, spark.sparkContext.broadcast(Phrases([(r["item_id"], bytes(r["text"])) for r in own], length)), part + 1 < parts)
        if part + 1 < parts:
            found = settle(found, "benchmark-passages")
    return found.select("doc_id", "n_words", "spans", "item_ids")


def _search(docs: DataFrame, phrases, more: bool) -> DataFrame:
    """``docs`` with the passages of one part of the benchmark; their text only if ``more`` follow."""
    columns = ["doc_id", "text", "n_words", "spans", "item_ids"]
    types = [pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]

    def searched(held: list[tuple]) -> pa.RecordBatch:
        rows = _searched(phrases.value, held)
        values = [list(column) for column in zip(*rows)]
        if not more:
            values[1] = [None] * len(rows)
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*batch.select(["doc_id", "text", "spans", "item_ids"]).columns):
                held.append(tuple(value.as_py() for value in row))
                size += len(held[-1][1] or b"")
                if size > SHARD_BYTES:
                    yield searched(held)
                    held, size = [], 0
        if held:
            yield searched(held)

    return docs.mapInArrow(run, f"doc_id long, text binary, n_words long, spans {SPANS}, item_ids array<string>")


def cut_passages(text: Column | str, spans: Column | str) -> Column:
    """``text`` without the words in ``spans``, each span up to the next word that stays."""
    def cut(text: str | None, spans) -> str | None:
        if text is None or spans is None or not len(spans):
            return text
        raw = text.encode()
        starts = [m.start() for m in re.finditer(rb"[^ ]+", raw.translate(LOWER))] + [len(raw)]
        edges = [0, *(starts[span[end]] for span in spans for end in ("start", "end")), len(raw)]
        return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()

    return F.pandas_udf(lambda texts, spans: pd.Series([cut(*row) for row in zip(texts, spans)], index=texts.index, dtype=object), "string")(text, spans)
