"""The toxicity network: gradients against finite differences, windows, and accuracy on texts it never saw.

The insults are invented words; the texts are made up for the test.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from shiftcast.llm.textbytes import texts
from shiftcast.llm.toxicity import WINDOW, Network, read_words, score_documents, train


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    net = Network(np.arange(1, 6, dtype=np.uint64))
    net.weights = {k: rng.normal(0, 0.5, v.shape) for k, v in net.weights.items()}
    rows, y = rng.integers(0, 6, (7, WINDOW, 3)), rng.integers(0, 2, 7).astype(float)
    inside = np.arange(WINDOW) < rng.integers(1, WINDOW + 1, 7)[:, None]
    _, grads = net.gradients(rows, inside, y)
    for name, weight in net.weights.items():
        for at in zip(*(rng.integers(0, min(n, 6), 4) for n in weight.shape)):
            kept = weight[at]
            weight[at] = kept + 1e-5
            up, _ = net.gradients(rows, inside, y)
            weight[at] = kept - 1e-5
            down, _ = net.gradients(rows, inside, y)
            weight[at] = kept
            assert abs((up - down) / 2e-5 - grads[name][at]) < 1e-5, name


def test_windows_cover_every_word():
    for n in [0, 1, 12, 24, 25, 36, 37, 500]:
        batch = pa.record_batch([pa.array(["w " * n, "x y"])], ["text"])
        words = read_words(next(texts(batch)), np.empty(0, np.uint64))
        starts, owner = words.windows()
        at, inside = words.spread(starts, owner)
        assert sorted(set(at[inside].tolist())) == list(range(n + 2))


def test_every_byte_of_a_word_counts():
    def read(text: str) -> list:
        return read_words(next(texts(pa.record_batch([pa.array([text])], ["text"]))), np.empty(0, np.uint64)).rows.tolist()

    for n in (1, 9, 10, 11, 25, 60):
        word = "a" * n
        inputs = {str(read(word[:i] + "z" + word[i + 1:])) for i in range(n)}
        assert len(inputs) == n and str(read(word)) not in inputs
        assert len(read(word)) == -(-n // 10)
    assert read("alpha" + "x" * 50 + "omega") != read("alpha" + "vile" * 20 + "omega")


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    bad = ["grobnik", "Vlatzer", "smurgle", "plonkif"]

    def text(toxic: bool) -> str:
        words = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 7))) for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 4) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        return " ".join(words)

    net = train([(text(i % 3 == 0), int(i % 3 == 0)) for i in range(900)] + [(None, 0), ("", 0)])
    rows = [(i, text(i % 4 == 0), "clash") for i in range(400)] + [(1000, None, None), (1001, "", None), (1002, "x" * 100_000, None)]
    got = {r.doc_id: r.toxicity for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, toxicity string"), net).collect()}
    assert len(got) == 403 and got[1000] == got[1001] == 0 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.7) == (i % 4 == 0) for i in range(400)) >= 380
    assert score_documents(spark.createDataFrame([], "doc_id long, text string"), net).collect() == []
