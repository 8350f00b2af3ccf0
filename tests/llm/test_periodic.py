"""Runs of repeated words against a plain search of every period. The texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from shiftcast.llm.common_prefixes import CommonPrefixes
from shiftcast.llm.periodic import collapse_runs, runs


def plain_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = max(j, i + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng: random.Random, n: int, letters: int) -> list[int]:
    words = [rng.randrange(letters) for _ in range(n)]
    if n > 5 and rng.random() < 0.5:
        a = rng.randrange(n)
        p = rng.randint(1, max(1, (n - a) // 2))
        words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
    return words


def test_common_prefixes_equal_comparing_letters():
    rng = random.Random(2)
    for _ in range(60):
        sizes = [rng.choice([1, 3, 40, 200]) for _ in range(rng.randint(1, 4))]
        letters, owner = [], []
        for t, n in enumerate(sizes):
            letters += [w + 1 for w in looping(rng, n, rng.randint(1, 3))] + [0]
            owner += [t] * (n + 1)
        ask = CommonPrefixes(np.array(letters), np.array(owner))
        at = [rng.sample([i for i, o in enumerate(owner) if o == t], 2) for t in range(len(sizes)) for _ in range(20)]
        got = ask(np.array([a for a, _ in at]), np.array([b for _, b in at]))
        for (a, b), n in zip(at, got.tolist()):
            assert letters[a:a + n] == letters[b:b + n] and letters[a + n] != letters[b + n]


def test_runs_equal_plain_search():
    rng = random.Random(1)
    for trial in range(300):
        least = rng.choice([2, 4, 12])
        docs = [looping(rng, rng.choice([0, 1, 2, 5, 20, 80, 200]), rng.randint(1, 4)) for _ in range(rng.randint(1, 5))]
        first = np.r_[0, np.cumsum([len(d) for d in docs])].astype(np.int64)
        got = runs(np.array(sum(docs, []), np.int64), first, least).T.tolist()
        assert got == [[t, *r] for t, words in enumerate(docs) for r in plain_runs(words, least)]


def test_collapsed_texts(spark):
    rng = random.Random(5)
    spaces = [" ", "\n", "\t ", "  "]
    texts = [None, "", " \n ", "one", "é " * 5_000, "x" * 100_000, "a b c " * 30, " lead " + "tail of it\n" * 9]
    texts += ["".join(f"w{w}é{rng.choice(spaces)}" for w in looping(rng, rng.randint(5, 300), 50)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts + texts[-3:])], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(docs.repartition(3)).collect()}
    assert len(got) == len(texts) + 3
    for i, text in enumerate(texts):
        for c in "\n\t":
            text = (text or "").replace(c, " ")
        words = [w for w in text.split(" ") if w]
        want = plain_runs(words)
        dropped = {w for s, n, p in want for w in range(s + p, s + n)}
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
