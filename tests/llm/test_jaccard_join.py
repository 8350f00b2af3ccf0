"""The similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from shiftcast.llm.jaccard_join import _least_shared, _sketch_size, jaccard_components


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low = min(label[a], label[b])
                    changed |= label[a] != low or label[b] != low
                    label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in sets}


def invented_rows() -> list[tuple[int, str | None]]:
    """Invented texts: originals, edited copies, a passage that many share, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 4)))
    passage = [word() for _ in range(30)]
    texts: list[str | None] = [None, "", " \t\n", "One two", "one TWO", "one two three four", "É a b c d e", "é a b c d e",
                               "a b c d e f", "x " * 3000, "x " * 40]
    for _ in range(40):
        words = [word() for _ in range(rng.choice([5, 7, 30, 120]))] + passage * rng.randint(0, 1)
        for _ in range(rng.randint(1, 5)):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(copy) // 40))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_components_equal_brute_force(spark):
    rows = invented_rows()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id int, text string, set_id string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs.repartition(5)).collect()}
    want = brute_force(rows)
    assert got == want
    assert len({c for _, c in want.values()}) < len(want) - 20


def test_family_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr("shiftcast.llm.jaccard_join.BLOCK_SETS", 7)
    rows = invented_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()} == brute_force(rows)


def test_short_texts_at_the_threshold(spark):
    """Texts beside themselves without their last words, for all small sizes that still reach 80%."""
    rng, texts = random.Random(4), []
    for size in range(4, 21):
        for missing in range(1, size // 5 + 1):
            for _ in range(6):
                words = ["".join(rng.choices("abcdefgh", k=8)) for _ in range(size + 4)]
                texts += [" ".join(words), " ".join(words[:-missing])]
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (len(shingles(t)), i - i % 2) for i, t in rows}


def test_linked_sets_share_as_much_of_their_sketches_as_the_filter_assumes():
    for pct in (30, 50, 60, 80, 95, 100):
        for a in range(1, 80):
            for b in range(a, a * 100 // pct + 1):
                both = -(-pct * (a + b) // (100 + pct))  # the fewest common shingles of a linked pair
                if both <= a:
                    # At worst the shingles that only one of them has come first in its sketch.
                    shared = min(_sketch_size(n, pct) - (n - both) for n in (a, b))
                    assert 1 <= max(_least_shared(a, pct), _least_shared(b, pct)) <= shared


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_regular_words_are_told_apart(spark):
    """Two letters in Thue-Morse order, on which sums of powers cancel out."""
    words = ["".join(pair[i.bit_count() % 2] for i in range(1_024)) for pair in ("ab", "ba", "AB")]
    got = jaccard_components(spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 1, 2: 0}
