"""SentencePiece encoding and decoding of whole columns with an existing BPE model.

Texts are cut into words, and words that weren't seen lately are encoded together: those of
equal length advance one character at a time in numpy.  At each end position the hashes of
the substrings before it are looked up among the sorted piece keys, and the best piece that
may follow the one before it becomes the backpointer.

Merging a text's characters pair by pair, as BPE does, never merges across two neighbouring
pieces of its result.  So a segmentation is the model's own if each piece, and each two
neighbours, come out unchanged when merged alone, and for every prefix exactly one last
piece fits.  Scoring this fit makes the Viterbi path equal to the model's encoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SPACE = "▁"
BASE = np.uint64(0x100000001B3)
NEVER = np.iinfo(np.int64).max
CACHE_BITS = 21           # remembered pairs of pieces
MOST_BYTES, ENTRY_BYTES = 256 << 20, 250  # remembered words, and what one takes besides its letters
BATCH_BYTES = 1 << 20     # of texts that are encoded together
BATCH_WORDS = 20_000      # words encoded together
_models: dict[str, SubwordModel] = {}


class SubwordModel:
    """A BPE model's pieces, and how each is merged from two others."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(count)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(count)]
        self.ids = {piece: i for i, piece in enumerate(pieces) if not special[i]}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("the model has pieces that reach across words")
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for i in np.flatnonzero(special):
            self.bytes[i] = b""
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        self.words: dict[str, bytes] = {}  # ids as little-endian 32-bit integers
        self.size = 0
        breaks = "" if any("\n" in piece for piece in self.ids) else "\n"
        self.word = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|\n")

        # Entry `count` stands for a character that no piece has, and for a word's start.
        self.other = count
        scores = np.array([-model.get_score(i) for i in range(count)])
        self.rank = np.append(np.unique(scores, return_inverse=True)[1], NEVER).astype(np.int64)
        self.left, self.right = np.full(count + 1, -1), np.full(count + 1, -1)
        self.made = np.full(count + 1, -1)  # when merging makes the piece
        self.length = np.array([*map(len, pieces), 99])
        self.hash = np.array([self._hash(piece) for piece in pieces] + [1], np.uint64)
        self.power = np.cumprod(np.append(np.uint64(1), np.full(128, BASE)), dtype=np.uint64)
        whole = []
        for piece, i in sorted(self.ids.items(), key=lambda item: len(item[0])):
            parts = self._merge(piece)
            if len(parts) == 2:
                self.left[i], self.right[i] = parts
                self.made[i] = max(self.rank[i], self.made[parts[0]], self.made[parts[1]])
            if len(parts) <= 2:
                whole.append(i)
        self.longest = int(self.length[:-1][whole].max())
        self.all_keys, self.all_ids = self._sorted(np.array(list(self.ids.values())))
        self.keys, self.key_ids = self._sorted(np.array(whole))
        self.seen_pairs = np.full(1 << CACHE_BITS, -1, np.int64)
        self.seen_fit = np.zeros(1 << CACHE_BITS, bool)

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * int(BASE) + ord(c) + 1) % 2**64
        return value

    def _sorted(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self.hash[ids])
        return self.hash[ids][order], ids[order]

    @staticmethod
    def _find(hashes: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[at] == hashes, ids[at], -1)

    def _merge(self, piece: str) -> list[int]:
        """The two parts that are merged last, or what is left if the piece isn't reached."""
        parts = list(piece)
        while len(parts) > 2:
            best = min((self.rank[i], k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None) \
                if any(a + b in self.ids for a, b in zip(parts, parts[1:])) else None
            if best is None:
                break
            k = best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [self.ids.get(part, self.other) for part in parts]

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of pieces ``a`` and ``b`` leaves these two.

        Follows the pieces at their common edge back through their merges: the two stay
        apart unless some part of ``a`` and some part of ``b`` exist at the same time and
        merge before either is used up."""
        fit = np.ones(len(a), bool)
        rows, x, x_used = np.arange(len(a)), a, np.full(len(a), NEVER)
        while len(rows):
            inner, p, q, p_used, q_used = rows, x, b[rows], x_used, np.full(len(rows), NEVER)
            while len(inner):
                z = self._find(self.hash[p] * self.power[self.length[q]] + self.hash[q], self.all_keys, self.all_ids)
                when = np.maximum(self.rank[z], np.maximum(self.made[p], self.made[q]))
                fit[inner[(z >= 0) & (when < p_used) & (when <= q_used)]] = False
                deeper = self.left[q] >= 0
                inner, p, p_used, q_used, q = inner[deeper], p[deeper], p_used[deeper], self.made[q][deeper], self.left[q][deeper]
            deeper = fit[rows] & (self.right[x] >= 0)
            rows, x_used, x = rows[deeper], self.made[x][deeper], self.right[x][deeper]
        return fit

    def _fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pairs = a * (self.other + 1) + b
        slots = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        fit, new = self.seen_fit[slots], np.flatnonzero(self.seen_pairs[slots] != pairs)
        if len(new):
            unique, first, back = np.unique(pairs[new], return_index=True, return_inverse=True)
            own = self._apart(a[new[first]], b[new[first]])
            fit[new] = own[back]
            self.seen_pairs[slots[new[first]]] = unique
            self.seen_fit[slots[new[first]]] = own
        return fit

    def _encode_equal(self, words: list[str]) -> None:
        """Encode words of one length and remember them."""
        n, m = len(words[0]), len(words)
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(m, n).astype(np.uint64) + np.uint64(1)
        prefix = np.zeros((n + 1, m), np.uint64)
        for j in range(n):
            prefix[j + 1] = prefix[j] * BASE + chars[:, j]
        last, step = np.full((n + 1, m), self.other), np.zeros((n + 1, m), np.int64)
        for j in range(1, n + 1):
            lengths = np.arange(1, min(j, self.longest) + 1)
            piece = self._find(prefix[j] - prefix[j - lengths] * self.power[lengths][:, None], self.keys, self.key_ids)
            piece[0, piece[0] < 0] = self.other
            row, word = np.nonzero(piece >= 0)
            fit = self._fits(last[j - lengths[row], word], piece[row, word])
            score = np.zeros(piece.shape, np.int64)
            score[row[fit], word[fit]] = lengths[row[fit]]
            step[j] = score.max(axis=0)
            last[j] = piece[np.maximum(step[j], 1) - 1, np.arange(m)]
        ids, at, count, open_ = np.empty((m, n), "<i4"), np.full(m, n), np.zeros(m, np.int64), np.arange(m)
        while len(open_):  # from the words' ends back, filling the last columns first
            position = at[open_]
            ids[open_, n - 1 - count[open_]] = last[position, open_]
            count[open_] += 1
            at[open_] -= np.maximum(step[position, open_], 1)
            open_ = open_[at[open_] > 0]
        for word, row, skip in zip(words, ids, (n - count).tolist()):
            self.words[word] = row[skip:].tobytes()
        for k in np.flatnonzero((last == self.other)[1:].any(axis=0)):
            self.words[words[k]] = self._with_bytes(words[k], ids[k, n - count[k] :].tolist())

    def _with_bytes(self, word: str, ids: list[int]) -> bytes:
        """``ids`` with the bytes of each character that no piece has."""
        out, at = [], 0
        for piece in ids:
            out += [piece] if piece != self.other else [self.byte_ids[b] for b in word[at].encode()]
            at += 1 if piece == self.other else int(self.length[piece])
        return np.array(out, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [self.word.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if self.size > MOST_BYTES:
            self.words, self.size = {}, 0
        new = set(chain.from_iterable(words)).difference(self.words)
        self.size += sum(map(len, new)) + ENTRY_BYTES * len(new)
        by_length: dict[int, list[str]] = {}
        for word in new:
            by_length.setdefault(len(word), []).append(word)
        for equal in by_length.values():
            size = max(1, BATCH_WORDS * 16 // len(equal[0]) // 16)
            for k in range(0, len(equal), size):
                self._encode_equal(equal[k : k + size])
        return [np.frombuffer(b"".join(map(self.words.__getitem__, own)), "<i4") for own in words]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def load(path: str) -> SubwordModel:
    if path not in _models:
        _models[path] = SubwordModel(path)
    return _models[path]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """The piece ids of every document, as the BPE model in file ``model`` encodes its text.

    Returns one row per row of ``docs``: ``doc_id``, ``ids`` and ``restored``, whether decoding
    the ids gives the text back (not if it holds the character that marks spaces in pieces).
    A NULL text counts as empty and has no ids.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load(model)

        def encoded(doc_ids: list, texts: list[str]) -> pa.RecordBatch:
            ids = own.encode(texts)
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32()))
            restored = [own.decode(x) == text for x, text in zip(ids, texts)]
            return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), lists, pa.array(restored)], ["doc_id", "ids", "restored"])

        for batch in batches:
            doc_ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > BATCH_BYTES:
                    yield encoded(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
            if texts:
                yield encoded(doc_ids, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>, restored boolean")


def encode(text: Column | str, model: str) -> Column:
    """The piece ids of a text, as the BPE model in file ``model`` encodes it.

    Characters without a piece become their bytes.  NULL and empty texts have no ids.
    """
    def run(texts: pd.Series) -> pd.Series:
        own, rows = load(model), texts.fillna("").tolist()
        return pd.Series([ids for k in range(0, len(rows), 256) for ids in own.encode(rows[k : k + 256])], index=texts.index)

    return pandas_udf(run, "array<int>")(text)


def decode(ids: Column | str, model: str) -> Column:
    """The text of piece ids.  Gives encoded texts back, but for the character that marks
    spaces in pieces, which comes back as a space.  NULL ids stay NULL."""
    return pandas_udf(lambda rows: rows.map(lambda x: None if x is None else load(model).decode(x)), "string")(ids)
