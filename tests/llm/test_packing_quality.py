"""Packing as an exact round trip to the tokenizer, and quality counts against plain Python."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

from shiftcast.llm.packing import TOKENIZER_FILE, best_pattern, pack, solve_patterns
from shiftcast.llm.quality import order_rules, quality_verdicts

WORD = r"[^\x20\x09-\x0D]+"


def rows(n: int = 150) -> list[tuple[int, str | None]]:
    """Invented texts, deliberately full of odd signs."""
    rng = random.Random(4)
    odd = [None, "", " \n\t", "it's WE'LL é  x y İ ΟΔΟΣ 12three |", "<|endoftext|> a<|endoftext|>b", "a\x1fb\x85c", "x" * 5000,
           "same line\nsame line\n \n \nsame line \nother", "a b c a b c", "a b a b a b", "日本語 のテキスト", "İ\u0307x e\u0301 ΑΣ ΑΣ. \u0301a ǅ ﬃ", "<|startoftext|>x <|END<|endoftext|>", "A B C\n" * 60, "## $$ | " * 40]
    texts = odd + [" ".join(rng.choice(["der", "Ünder,", "of", "&&&", "thandered.\n", "ne'er"]) + "x" * rng.randint(0, 3)
                            for _ in range(rng.choice([3, 60, 400, 2500]))) for _ in range(n)]
    return list(enumerate(texts))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
@pytest.mark.parametrize("size", [256, 2048])
def test_pieces_restore_every_document(spark, size):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    data = rows()
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in data], "doc_id int, text string, length int, ids string")
    got = pack(docs.repartition(5), size=size, keep_ids=True).collect()
    pieces, sequences = {}, {}
    for r in got:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in data:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [x for r in own for x in r.ids] == want, text
        assert [r.start for r in own] == list(np.cumsum([0] + [r.length for r in own])[:-1]) and own[0].doc_tokens == len(want)
    for s in sequences.values():
        s.sort(key=lambda r: r.offset)
        assert [r.offset for r in s] == list(np.cumsum([0] + [r.length for r in s])[:-1])
        assert sum(r.length for r in s) <= size
    assert sum(r.length for r in got) > 0.9 * size * (len(sequences) - 1)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_short_texts_fill_their_sequences(spark):
    docs = spark.range(4_000).selectExpr("id as doc_id", "if(id % 5 = 0, 'two words', 'one') as text")
    got = pack(docs.repartition(3)).groupBy("sequence_id").sum("length").collect()
    assert sum(r[1] for r in got) == 4_000 * 2 + 800 and max(r[1] for r in got) <= 2_048
    assert 4_000 * 2 + 800 > 0.95 * 2_048 * (len(got) - 1) and len(got) <= 5


def test_patterns_use_every_length_and_waste_little():
    rng = np.random.default_rng(1)
    units, counts = np.arange(1, 65), rng.integers(0, 9000, 64) // np.arange(1, 65)
    chosen = solve_patterns(units[counts > 0], counts[counts > 0], 64)
    assert (sum(p * n for p, n in chosen) == counts[counts > 0]).all()
    assert all(p @ units[counts > 0] <= 64 for p, _ in chosen)
    assert sum(n for _, n in chosen) <= 1.01 * units @ counts / 64 + 20
    value, pattern = best_pattern(np.array([1.0, 3.1, 4.4]), np.array([1, 3, 4]), 10)
    assert value == pytest.approx(10.8) and pattern.tolist() == [2, 0, 2]


def counts_of(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_plain_python(spark):
    data = rows(40)
    docs = spark.createDataFrame([(i, t, True) for i, t in data], "doc_id long, text string, kept boolean")
    got = {r.doc_id: r for r in quality_verdicts(docs.repartition(3)).collect()}
    assert len(got) == len(data)
    for i, text in data:
        r, want = got[i], counts_of(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (r.rejected_by is None) and not (r.kept and r.base_failed)


def regular_word(first: str, second: str, length: int = 1_024) -> str:
    """Two letters in Thue-Morse order, on which sums of powers cancel out."""
    return "".join((first, second)[i.bit_count() % 2] for i in range(length))


def test_regular_lines_are_told_apart(spark):
    texts = [f"{regular_word('a', 'b')}\n{regular_word('b', 'a')}", f"{regular_word('a', 'b')}\n{regular_word('a', 'b')}"]
    got = quality_verdicts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_dup_lines for r in got} == {0: 0, 1: 1}


def rejecting_rules(text: str) -> set[str]:
    """The rules that reject a text, each worked out alone."""
    n_words, _, n_symbols, n_dup_lines, _ = counts_of(text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    data = text.encode()
    found = {"symbols": n_symbols > 0.1 * n_words, "duplicate_lines": n_dup_lines > 0.3 * len(lines),
             "capitals": len(re.findall("[A-Z]", text)) > 0.5 * len(re.findall("[A-Za-z]", text)),
             "compressible": len(zlib.compress(data, 1)) < 0.15 * len(data)}
    return {name for name, rejects in found.items() if rejects}


def test_verdicts_equal_each_rule_alone(spark):
    """Invented texts that pass the base rules, of which some break one rule or several."""
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(10**6)}é" for _ in range(n)]
    texts = []
    for i in range(60):
        own = words(rng.randint(55, 90))
        if i % 3 == 0:
            own = [w + "#" * (rng.random() < 0.15) for w in own]
        if i % 4 == 0:
            own = [w.upper() + "AB" * rng.randint(0, 2) for w in own]
        lines = [" ".join(own[k:k + 9]) for k in range(0, len(own), 9)] + ["same"] * rng.choice([0, 0, 2, 3, 5, 9])
        texts.append("\n".join(lines))
    texts += [" ".join("a" * k for k in range(100, 160)), " ".join(words(50)), " ".join(words(49))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hit = set()
    for r in quality_verdicts(docs.repartition(4), sample_rows=7).collect():
        rejecting = rejecting_rules(texts[r.doc_id])
        hit |= rejecting
        assert r.kept == (not r.base_failed and not rejecting)
        assert r.kept or r.rejected_by in ({"base"} if r.base_failed else rejecting)
    assert len(hit) == 4


def test_rules_that_reject_more_per_second_come_first(spark):
    texts = [(" ".join(f"{i}$x{k}" for k in range(60)),) for i in range(50)]
    assert order_rules(spark.createDataFrame(texts, "text string"))[0] == "symbols"
    assert len(order_rules(spark.createDataFrame([], "text string"))) == 4


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(empty).collect() == [] and quality_verdicts(empty).collect() == []
