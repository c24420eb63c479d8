"""Benchmark passages in documents against a search of every window at every place."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cohortkit.llm import decontamination as dc


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_suffixes_are_sorted():
    rnd = random.Random(2)
    for k in range(200):
        symbols = rnd.choices(range(1 + k % 4), k=rnd.randint(0, 60)) * (1 + k % 3) + [9]
        got = dc.suffix_array(np.array(symbols))
        assert got.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def made_up(rnd):
    """Made-up items and documents that share words, and passages of some lengths."""
    vocabulary = ["".join(rnd.choices("abé1", k=rnd.randint(1, 3))) for _ in range(30)]
    say = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    items = [(str(k), say(rnd.randint(8, 40))) for k in range(12)]
    items += [("short", "Only Three words"), ("short", "Only Three words"), ("one", "zebra"), ("b2", items[0][1]), (None, "nameless item"),
              ("empty", ""), ("null", None), ("marks", "... !")]
    texts = [None, "", " -- ", "zebra", "ZEBRA-zebra!", "only THREE\x00words; only three", "a nameless item", "ab " * 30_000 + "zebra"]
    for k in range(40):
        own = rnd.choice(items[:12])[1].split()
        at = rnd.randrange(len(own))
        texts.append(f"{say(rnd.randint(0, 30))} new {' / '.join(own[at : at + rnd.randint(1, 15)])}. {say(5)}, {items[k % 12][1].upper()}")
    return items, texts + texts[-3:]


def expected(items, text):
    """Words of a text, those within benchmark windows, and the items that have these."""
    windows = {}
    for name, item in items:
        own = words_of(item)
        for k in range(max(1, len(own) - 9)) if own else []:
            windows.setdefault(tuple(own[k : k + 10]), set()).add(name)
    own, hit, names = words_of(text), set(), set()
    for n in {len(w) for w in windows}:
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                names |= windows[tuple(own[i : i + n])]
    return len(own), hit, sorted(names - {None})


@pytest.mark.parametrize("part_bytes", [dc.PART_BYTES, 700])
def test_passages_equal_a_plain_search(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(dc, "PART_BYTES", part_bytes)
    items, texts = made_up(random.Random(6))
    docs = spark.createDataFrame([(k, t, "kept", 3) for k, t in enumerate(texts)], "doc_id long, text string, spans string, n_words int")
    found = dc.find_passages(docs.repartition(3), spark.createDataFrame(items, "item_id string, text string"))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        spans = [(s["start"], s["end"]) for s in rows[k]["spans"]]
        assert (rows[k]["n_words"], {i for a, b in spans for i in range(a, b)}, rows[k]["item_ids"]) == expected(items, text)
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_passages_across_shards_are_found(monkeypatch):
    monkeypatch.setattr(dc, "SHARD_WORDS", 16)
    monkeypatch.setattr(dc, "SAMPLE", 3)
    items, texts = made_up(random.Random(7))
    texts[7] = "ab " * 50 + "zebra"
    phrases = dc.Phrases([(name, (text or "").encode()) for name, text in items], 10)
    found = dc._searched(phrases, [(k, (t or "").encode(), None, None) for k, t in enumerate(texts)])
    for text, (_, _, count, spans, names) in zip(texts, found):
        assert (count, {i for s in spans for i in range(s["start"], s["end"])}, names) == expected(items, text)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "one two")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in dc.find_passages(docs, items).collect()] == [(1, 2, [], [])]
    assert dc.find_passages(docs.limit(0), items).count() == 0


def test_passages_are_cut_from_texts(spark):
    rows = [("Keep é (this): remove it, too. Keep that.", [(3, 6)]), ("all gone!", [(0, 2)]), ("a b c d", [(0, 1), (2, 3)]), ("stays", []), (None, [])]
    docs = spark.createDataFrame(rows, f"text string, spans {dc.SPANS}")
    got = [r[0] for r in docs.select(dc.cut_passages("text", "spans")).collect()]
    assert got == ["Keep é (this): Keep that.", "", "b d", "stays", None]
