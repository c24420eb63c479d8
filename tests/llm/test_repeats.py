"""Repeated stretches against a search of every start and period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from cohortkit.llm import repeats


def plain(words: list) -> list[tuple[int, int, int]]:
    """Every stretch, by trying all periods; of equal stretches the smallest period stays."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def sequences():
    rnd = random.Random(8)
    for k in range(400):
        few = rnd.randint(1, 4)
        words = rnd.choices(range(few), k=rnd.randint(0, 90))
        if k % 2:
            own = rnd.choices(range(few + 2), k=rnd.randint(1, 20))
            words += own * rnd.randint(2, 9) + own[: rnd.randint(0, len(own))] + rnd.choices(range(few), k=rnd.randint(0, 30))
        yield words
    yield [0] * 3000
    yield ([0] * 30 + [1]) * 40
    yield list(range(700)) * 5 + [3]
    a = [0]
    while len(a) < 1000:
        a = a + [1 - x for x in a]  # has no stretch of three periods
    yield a


@pytest.mark.parametrize("at_once", [1 << 19, 8])
def test_stretches_equal_a_plain_search(monkeypatch, at_once):
    monkeypatch.setattr(repeats, "AT_ONCE", at_once)
    for words in sequences():
        assert repeats.find_repeats(np.array(words, np.int64)) == plain(words), words


def test_documents(spark):
    texts = [None, "", " \t\n", "no no no no no no", "No no no no no no", "a b\x0ba b\na  b a b end", "é è " * 5 + "ê", "x " * 400_000,
             "no no no", "no no no", "a\x00b " * 6, " ".join(map(str, range(30_000))) + " tail" * 6,
             *(" ".join("w%d" % w for w in words) for words in list(sequences())[:40])]
    docs = spark.createDataFrame([(k if k else None, t, 7, "x") for k, t in enumerate(texts)], "doc_id long, text string, start int, repeats string")
    rows = {r["doc_id"] or 0: r for r in repeats.repeated_stretches(docs.unionAll(docs)).collect()}
    assert repeats.repeated_stretches(docs.unionAll(docs)).count() == 2 * len(texts)
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        want = plain([numbers[w] for w in words]) if len(words) < 10_000 else [(0, 400_000, 1)] if k == 7 else [(30_000, 6, 1)]
        assert [tuple(r) for r in rows[k]["repeats"]] == want and rows[k]["n_words"] == len(words)
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert rows[k]["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert repeats.repeated_stretches(docs.limit(0)).count() == 0


def test_summary(spark):
    docs = spark.createDataFrame([(0, "a a a a a a b c b c b c b c b c b c b"), (1, "no repeats"), (2, None), (3, "x y " * 4 + "z z " * 4)],
                                 "doc_id long, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r["doc_id"]: tuple(r)[1:] for r in repeats.summarise_repeats(repeats.repeated_stretches(docs)).collect()}
    assert got == {
        0: (2, 6, 13, 2, 6500, digest("0,6,1\n6,13,2\n"), digest("a b c")),
        1: (0, None, None, None, None, digest(""), digest("no repeats")),
        2: (0, None, None, None, None, digest(""), digest("")),
        3: (2, 8, 8, 1, 8000, digest("0,8,2\n8,8,1\n"), digest("x y z"))}
