"""Packing of tokenised documents into training sequences of fixed length.

Each partition's documents form one stream of tokens in their order.  Dynamic programming
chooses where to cut it: a sequence shorter than its length costs its padding, and a cut
costs nothing after a document, a little after a sentence and more inside one.  As the
padding is linear in the start of a sequence, a monotone queue over the possible starts
gives each position its best one in constant time.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE_CUT, INNER_CUT = 2, 32     # costs of a cut, in tokens of padding
STRIDE = 64                         # tokens between possible cuts where no sentence ends
SEQUENCES_AT_ONCE = 64              # sequences' worth of tokens that are cut together
MOST_BYTES, ENTRY_BYTES = 512 << 20, 350  # remembered words, and what one takes besides its letters
BATCH_BYTES = 1 << 20               # of texts that are encoded together
AT_ONCE = 100                       # pieces of words that are encoded together
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_tokenizers: dict[str, WordIds] = {}


class _IdLists:
    """Lists of ids, numbered in the order in which they are added."""

    def __init__(self):
        self.ids, self.ends, self.count = np.empty(1 << 16, np.uint32), np.zeros(1 << 16, np.int64), 0

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        start, first = int(self.ends[self.count]), self.count + 1
        while len(self.ids) < start + len(ids):
            self.ids = np.append(self.ids, np.empty_like(self.ids))
        while len(self.ends) < first + len(lengths):
            self.ends = np.append(self.ends, np.empty_like(self.ends))
        self.ids[start : start + len(ids)] = ids
        self.ends[first : first + len(lengths)] = start + np.cumsum(lengths)
        self.count += len(lengths)

    def joined(self, numbers: np.ndarray, groups: np.ndarray | list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered lists in turn, and how many of them each group of so many
        lists has."""
        starts = self.ends[numbers]
        lengths = self.ends[numbers + 1] - starts
        ends = np.append(0, np.cumsum(lengths))
        return self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)], np.diff(ends[np.cumsum(np.append(0, groups).astype(np.int64))])


class _Numbers(defaultdict):
    """Numbers of texts in the order in which they are first asked for."""

    def __init__(self):
        super().__init__(count().__next__)

    def of(self, texts: Iterable[str]) -> tuple[np.ndarray, list[str]]:
        """The number of each text, and the new ones among them."""
        known = len(self)
        numbers = np.array(list(map(self.__getitem__, texts)), np.int64)
        return numbers, list(islice(reversed(self), len(self) - known))[::-1]


class WordIds:
    """Token ids of texts by their words, which are remembered.

    For tokenizers that never join text across a space or line break, so that a text's
    ids are those of its words in turn.  If the tokenizer cuts words into pieces by a pattern
    and marks the last token of a piece, new pieces are encoded many at a time, separated by
    spaces, as most new words consist of known pieces.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        mark = settings["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.sentence_end, self.piece_end = np.zeros((2, self.tokenizer.get_vocab_size()), bool)
        self.sentence_end[[i for word, i in vocabulary.items() if word.removesuffix(mark or "")[-1:] in (".", "!", "?")]] = True
        cutter = settings["pre_tokenizer"] or {}
        cutter = next(iter(cutter.get("pretokenizers", [])), cutter)
        self.cut = None
        if mark and cutter.get("type") == "Split" and cutter["invert"] and "Regex" in cutter["pattern"]:
            self.cut = regex.compile(cutter["pattern"]["Regex"]).findall
            self.piece_end[[i for word, i in vocabulary.items() if word.endswith(mark)]] = True
        # Sigma's lower case depends on what follows it.
        self.special = [*(token["content"] for token in settings["added_tokens"]), "Σ"]
        self.cased = str.lower if '"Lowercase"' in json.dumps(settings["normalizer"]) else str
        self._forget()

    def _forget(self) -> None:
        self.words, self.pieces, self.word_ids, self.piece_ids, self.size = _Numbers(), _Numbers(), _IdLists(), _IdLists(), 0

    def _plain(self, text: str) -> bool:
        """Whether the tokenizer cuts a text where the pattern does, before it normalises it."""
        return bool(self.cut) and (text.isascii() or len(text.lower()) == len(text) and is_normalized("NFC", text)) and not any(
            token in text for token in self.special)

    def _learn_pieces(self, new: list[str]) -> None:
        groups = [new[k : k + AT_ONCE] for k in range(0, len(new), AT_ONCE)]
        texts = [" ".join(group) for group in groups]
        for group, text, found in zip(groups, texts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(self.piece_end[ids])
            lengths = np.diff(ends, prepend=-1)
            if len(ends) != len(group) or not self._plain(text):
                each = [own.ids for own in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
                ids, lengths = np.array(list(chain.from_iterable(each)), np.uint32), np.array(list(map(len, each)))
            self.piece_ids.add(ids, lengths)

    def _learn(self, new: list[str]) -> None:
        text, lengths = "\n".join(new), np.array(list(map(len, new)), np.int64)
        pieces = self.cut(self.cased(text)) if self._plain(text) else []
        ends = np.cumsum(np.array(list(map(len, pieces)), np.int64))
        if pieces and ends[-1] == lengths.sum():  # the pieces of all words, without gaps
            counts = np.diff(np.searchsorted(ends, np.cumsum(lengths), "right"), prepend=0)
        else:
            each = [self.cut(self.cased(word)) if self._plain(word) else [word] for word in new]
            pieces, counts = list(chain.from_iterable(each)), list(map(len, each))
        numbers, new = self.pieces.of(pieces)
        self._learn_pieces(new)
        self.word_ids.add(*self.piece_ids.joined(numbers, counts))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and how many each has."""
        if self.size > MOST_BYTES:
            self._forget()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        numbers, new = self.words.of(chain.from_iterable(split))
        self.size += sum(map(len, new)) + ENTRY_BYTES * len(new)
        self._learn(new)
        return self.word_ids.joined(numbers, list(map(len, split)))


def best_cuts(positions: list[int], costs: list[int], length: int) -> list[int]:
    """Ends of full sequences over a stream with possible cuts at ``positions``.

    ``positions`` ascend from 0 to the stream's end in steps of at most ``length``;
    ``costs`` are those of a cut there.  What lies behind the last returned end is at most
    ``length`` long and left to the caller.
    """
    total, before = [0], [0]
    queue = deque([(0, 0, 0)])  # starts within reach: cost so far plus position (ascending), start, number
    for i, (at, cut) in enumerate(zip(positions[1:], costs[1:]), 1):
        first = at - length
        while queue[0][1] < first:
            queue.popleft()
        best, _, start = queue[0]
        before.append(start)
        total.append(best - first + cut)
        cost = best + length + cut
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, at, i))
    end = positions[-1]
    reach = [i for i in range(np.searchsorted(positions, end - length), len(positions)) if positions[i] < end]
    i = min(reach, key=total.__getitem__)
    ends = []
    while i:
        ends.append(positions[i])
        i = before[i]
    return ends[::-1]


class _Stream:
    """A partition's tokens that aren't in a sequence yet."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.docs: list[tuple] = []        # (doc_id, tokens before the part held here, tokens in all)
        self.parts: list[np.ndarray] = []  # ids by document
        self.cuts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, doc_ids: list, ids: np.ndarray, lengths: np.ndarray, sentence_end: np.ndarray) -> None:
        """Add documents of so many ids each, the last one of each its end;
        ``sentence_end``: whether a sentence ends with each id."""
        doc_ends = np.cumsum(lengths)
        after = np.flatnonzero(sentence_end) + 1
        at = np.sort(np.concatenate((after, doc_ends)))
        starts = np.append(0, at[:-1])
        more = np.maximum(at - starts - 1, 0) // STRIDE     # cuts where no sentence ends for long
        inner = np.repeat(starts, more) + STRIDE * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1)
        at = np.concatenate((after, inner, doc_ends))
        cost = np.repeat([SENTENCE_CUT, INNER_CUT, 0], [len(after), len(inner), len(doc_ends)])
        order = np.argsort(at, kind="stable")
        self.docs += [(doc_id, 0, size) for doc_id, size in zip(doc_ids, lengths.tolist())]
        self.parts += np.split(ids, doc_ends[:-1])
        self.cuts.append((at[order] + self.size, cost[order]))
        self.size += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pieces of all sequences that can be filled; all pieces if ``last``."""
        positions = np.concatenate(([0], *(at for at, _ in self.cuts)))
        costs = np.concatenate(([0], *(cost for _, cost in self.cuts)))
        ends = best_cuts(positions.tolist(), costs.tolist(), self.length)
        if last:  # the rest goes to sequences of a power of two each, which need no padding
            at = ends[-1] if ends else 0
            while at < self.size:
                at += 1 << min(self.size - at, self.length).bit_length() - 1
                ends.append(at)
        end = ends[-1] if ends else 0
        ids = np.concatenate(self.parts)
        doc_at = np.cumsum([0, *map(len, self.parts)])
        starts = np.unique(np.concatenate(([0], ends, doc_at)))
        starts = starts[starts < end]
        lengths = np.diff(np.append(starts, end))
        doc = np.searchsorted(doc_at, starts, "right") - 1
        sequence_starts = np.array([0, *ends])
        sequence = np.searchsorted(sequence_starts, starts, "right") - 1
        held = np.array([before for _, before, _ in self.docs], np.int64)
        columns = [
            pa.array([self.docs[d][0] for d in doc], pa.int64()), pa.array(starts - doc_at[doc] + held[doc], pa.int64()),
            pa.array(lengths, pa.int64()), pa.array([ids[a : a + n].tobytes() for a, n in zip(starts, lengths)], pa.binary()),
            pa.array([self.docs[d][2] for d in doc], pa.int64()), pa.array(self.sequence + sequence, pa.int64()),
            pa.array(starts - sequence_starts[sequence], pa.int64())]
        self.sequence += len(ends)
        keep = int(np.searchsorted(doc_at, end, "right")) - 1 if end < self.size else len(self.docs)
        skip = end - int(doc_at[min(keep, len(doc_at) - 1)])
        self.docs, self.parts = self.docs[keep:], self.parts[keep:]
        if self.docs and skip:
            doc_id, before, total = self.docs[0]
            self.docs[0], self.parts[0] = (doc_id, before + skip, total), self.parts[0][skip:]
        ahead = positions > end
        self.cuts, self.size = [(positions[ahead] - end, costs[ahead])], self.size - end
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut all documents into pieces and lay these out in sequences of ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file on every executor; each document's ids
    are followed by ``end_id``.  Returns one row per piece: ``doc_id``, ``start`` (the
    document's ids before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` (ids before it in its
    sequence).  Every id lies in exactly one piece.  The tokens left at the end of a
    partition fill sequences whose lengths are powers of two.

    A NULL or empty text is just the end id.  Repeated rows are packed each, a NULL
    ``doc_id`` is kept, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = WordIds(tokenizer)
        words = _tokenizers[tokenizer]
        stream = _Stream(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            doc_ids, texts, size = [], [], 0
            for row, (doc_id, text) in enumerate(zip(batch.column(0), batch.column(1)), 1):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > BATCH_BYTES or row == batch.num_rows:
                    ids, lengths = words.encode(texts)
                    ends = np.cumsum(lengths)
                    stream.add(doc_ids, np.insert(ids, ends, end_id), lengths + 1, np.insert(words.sentence_end[ids], ends, False))
                    doc_ids, texts, size = [], [], 0
                    if stream.size > SEQUENCES_AT_ONCE * length:
                        yield stream.pack(last=False)
        if stream.size:
            yield stream.pack(last=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
