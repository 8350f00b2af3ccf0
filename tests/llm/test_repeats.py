"""Suffix arrays against sorting, and removed passages against a plain search of every string."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from shiftcast.llm.repeats import remove_repeats
from shiftcast.llm.suffix_arrays import suffix_array


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(0)
    for trial in range(200):
        data = rng.integers(trial % 2, rng.integers(2, 6), rng.integers(0, 60)).astype(np.uint8)
        raw = data.tobytes()
        assert suffix_array(data, 1000).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - 99):
            if data[a:a + 100] in seen:
                gone[a:a + 100] = True
            seen.add(data[a:a + 100])
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        out[i] = len(data), int(gone.sum()), int(np.diff(np.r_[0, gone]).clip(0).sum() if len(data) else 0), hashlib.sha256(left).hexdigest()
    return out


def rows() -> list[tuple[int, str | None]]:
    """Invented texts with shared passages just above and below the limit, copies, and repetitive texts."""
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [text(n) for n in (60, 90, 95, 100, 130, 400)]
    texts = [None, "", "x", "x" * 99, "x" * 100, "x" * 101, "x" * 5000, "ab" * 400, "\0" * 300, text(99), "abcdefghij" * 30]
    for _ in range(60):
        texts.append("".join(rng.choice(passages) if rng.random() < 0.4 else text(rng.randint(0, 150)) for _ in range(rng.randint(1, 6))))
    texts += rng.sample(texts, 20)
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_removed_bytes_equal_brute_force(spark):
    data = rows()
    docs = spark.createDataFrame([(i, t, 1, b"") for i, t in data], "doc_id int, text string, n_bytes int, keys binary")
    got = remove_repeats(docs.repartition(6), keep_text=True).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == brute_force(data) and len(got) == len(data)
    assert all((r.kept_text is None) == (r.n_removed == 0) for r in got)


def test_text_that_repeats_itself_at_a_short_distance(spark):
    """Each text alone in its table, so that no other text has its strings."""
    unit = "".join(random.Random(3).sample([chr(c) for c in range(48, 123)], 68))
    for text in ("x" * 150, "ab" * 60, (unit * 3)[:168], (unit * 3)[:167], "-" + unit[:40] * 4 + "+"):
        r, = remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
        assert {1: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)} == brute_force([(1, text)])


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
