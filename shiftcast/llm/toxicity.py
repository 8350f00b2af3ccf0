"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. A word enters as its own vector, if the training texts hold it often enough, and
as vectors of its first and last characters. Words of more than ten bytes enter in several pieces, so every byte counts. Training runs in numpy on a bounded sample of labelled texts; scoring
reads every overlapping window of every text, and a text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shiftcast.llm.textbytes import Texts, mix, span_hashes, texts, word_bounds
from shiftcast.session import ship_package

WINDOW, STRIDE = 24, 12
TRAIN_TOXIC, TRAIN_CLEAN = 1_000, 2_000
TOXIC_SCORE = 0.7
MIN_TEXTS = 3
_WORD_DIM, _CHAR_DIM, _HIDDEN = 16, 8, 8
_CHAR_ROWS = 4_096
_PIECE_BYTES = 10
_SCORED_AT_ONCE = 4_096


@dataclass
class Words:
    """Rows of the word and character tables for every word, or piece of a long one; ``first`` cuts them by text."""

    rows: np.ndarray  # pieces x 3: the word, the piece's first and its last characters
    first: np.ndarray

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every window, and its text. Each text with a word has one at least."""
        n = np.diff(self.first)
        count = np.where(n > 0, np.maximum(1, -(-(n - WINDOW + STRIDE) // STRIDE)), 0)
        owner = np.repeat(np.arange(len(n)), count)
        return self.first[owner] + STRIDE * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)), owner

    def spread(self, starts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions of each window, and which of them lie in its text."""
        at = starts[:, None] + np.arange(WINDOW)
        return np.minimum(at, len(self.rows) - 1), at < self.first[owner + 1][:, None]


def _pieces(starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut words into pieces of ``_PIECE_BYTES`` at most: each piece's word, start and end, and each text's first piece."""
    count = np.maximum(1, -(-(ends - starts) // _PIECE_BYTES))
    before = np.r_[0, np.cumsum(count)]
    word = np.repeat(np.arange(len(starts)), count)
    start = starts[word] + _PIECE_BYTES * (np.arange(len(word)) - before[word])
    return word, start, np.minimum(start + _PIECE_BYTES, ends[word]), before[first]


def read_words(t: Texts, vocabulary: np.ndarray) -> Words:
    starts, ends, first = word_bounds(t)
    h = span_hashes(t.data, starts, ends, fold_case=True)
    word = np.minimum(np.searchsorted(vocabulary, h), max(len(vocabulary) - 1, 0))
    word = np.where(vocabulary[word] == h, word + 1, 0) if len(vocabulary) else np.zeros(len(h), int)
    of, starts, ends, first = _pieces(starts, ends, first)
    folded = t.data | ((t.data >= 65) & (t.data <= 90)).astype(np.uint8) << 5
    last = np.maximum(ends - 1, starts)
    head, tail = np.zeros(len(starts), np.uint64), np.full(len(starts), 1, np.uint64)
    for k in range(_PIECE_BYTES // 2):
        head = (head << np.uint64(8)) | folded[np.minimum(starts + k, last)]
        tail = (tail << np.uint64(8)) | folded[np.maximum(last - k, starts)]
    chars = [(mix(x) % np.uint64(_CHAR_ROWS)).astype(np.int64) for x in (head, tail)]
    return Words(np.stack([word[of], *chars], axis=1), first)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The weights, their gradients and the forward pass."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.vocabulary = vocabulary
        self.weights = {"word": np.zeros((len(vocabulary) + 1, _WORD_DIM), np.float32),
                        "char": np.zeros((_CHAR_ROWS, _CHAR_DIM), np.float32),
                        "look": np.zeros(2 * _HIDDEN, np.float32), "out": small(2 * _HIDDEN, 1)[:, 0],
                        "bias": np.full(1, -1, np.float32)}
        self.weights["word"] += rng.normal(0, 0.05, self.weights["word"].shape).astype(np.float32)
        for way in ("ahead", "back"):
            self.weights |= {f"in_{way}": small(_WORD_DIM + _CHAR_DIM, 3 * _HIDDEN), f"state_{way}": small(_HIDDEN, 3 * _HIDDEN),
                             f"gate_{way}": np.zeros(3 * _HIDDEN, np.float32)}

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        w = self.weights
        return np.concatenate([w["word"][rows[..., 0]], w["char"][rows[..., 1]] + w["char"][rows[..., 2]]], axis=-1)

    def _run(self, x: np.ndarray, inside: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States after each word (windows x words x hidden) for projected inputs ``x``; outside the text they stay."""
        u, k = self.weights[f"state_{way}"], _HIDDEN
        h = np.zeros((len(x), k), x.dtype)
        out = np.empty((*x.shape[:2], k), x.dtype)
        for t in range(x.shape[1]) if way == "ahead" else range(x.shape[1] - 1, -1, -1):
            hu = h @ u
            gates = _sigmoid(x[:, t, :2 * k] + hu[:, :2 * k])
            z, r = gates[:, :k], gates[:, k:]
            new = np.tanh(x[:, t, 2 * k:] + r * hu[:, 2 * k:])
            if trace is not None:
                trace.append((t, h, z, r, new, hu[:, 2 * k:]))
            h = np.where(inside[:, t, None], new + z * (h - new), h)
            out[:, t] = h
        return out

    def _pool(self, h: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        look = np.where(inside, h @ self.weights["look"], -1e9)
        a = np.exp(look - look.max(axis=1, keepdims=True))
        a /= a.sum(axis=1, keepdims=True)
        pooled = (a[:, None, :] @ h)[:, 0]
        return a, pooled, _sigmoid(pooled @ self.weights["out"] + self.weights["bias"])

    def gradients(self, rows: np.ndarray, inside: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy of some windows (windows x words x 3) and its gradient for every weight."""
        w, k, n = self.weights, _HIDDEN, len(y)
        x = self.vectors(rows)
        traces = {"ahead": [], "back": []}
        h = np.concatenate([self._run(x @ w[f"in_{way}"] + w[f"gate_{way}"], inside, way, tr) for way, tr in traces.items()], axis=2)
        a, pooled, p = self._pool(h, inside)
        loss = -float(np.mean(np.log(np.where(y > 0, p, 1 - p) + 1e-7)))
        d = ((p - y) / n).astype(x.dtype)
        g = {"out": d @ pooled, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * w["out"]
        d_a = (h @ d_pooled[:, :, None])[:, :, 0]
        d_look = a * (d_a - (a * d_a).sum(axis=1, keepdims=True))
        g["look"] = np.tensordot(d_look, h, 2)
        d_h = a[:, :, None] * d_pooled[:, None] + d_look[:, :, None] * w["look"]
        d_x = np.zeros_like(x)
        for i, (way, trace) in enumerate(traces.items()):
            u, carry = w[f"state_{way}"], np.zeros((n, k), x.dtype)
            d_in, g_u = np.zeros((*x.shape[:2], 3 * k), x.dtype), np.zeros_like(u)
            for t, before, z, r, new, hn in reversed(trace):
                total = carry + d_h[:, t, i * k:(i + 1) * k]
                at = total * inside[:, t, None]
                d_new = at * (1 - z) * (1 - new * new)
                d_z, d_r = at * (before - new) * z * (1 - z), d_new * hn * r * (1 - r)
                through = np.concatenate([d_z, d_r, d_new * r], axis=1)
                g_u += before.T @ through
                d_in[:, t] = np.concatenate([d_z, d_r, d_new], axis=1)
                carry = through @ u.T + at * z + total * ~inside[:, t, None]
            g |= {f"state_{way}": g_u, f"in_{way}": np.tensordot(x, d_in, ([0, 1], [0, 1])), f"gate_{way}": d_in.sum(axis=(0, 1))}
            d_x += d_in @ w[f"in_{way}"].T
        g |= {"word": np.zeros_like(w["word"]), "char": np.zeros_like(w["char"])}
        np.add.at(g["word"], rows[..., 0], d_x[..., :_WORD_DIM])
        for c in (1, 2):
            np.add.at(g["char"], rows[..., c], d_x[..., _WORD_DIM:])
        return loss, g

    def score_rows(self, rows: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Toxicity of some windows (windows x words x 3), without keeping anything for other windows."""
        x, w = self.vectors(rows), self.weights
        h = np.concatenate([self._run(x @ w[f"in_{way}"] + w[f"gate_{way}"], inside, way) for way in ("ahead", "back")], axis=2)
        return self._pool(h, inside)[2]

    def score_windows(self, words: Words, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Toxicity of each window. Words are projected once for all windows that are scored together."""
        w, out = self.weights, np.empty(len(starts), np.float32)
        for lo in range(0, len(starts), _SCORED_AT_ONCE):
            part = slice(lo, lo + _SCORED_AT_ONCE)
            at, inside = words.spread(starts[part], owner[part])
            begin = starts[lo]
            x = self.vectors(words.rows[begin:at.max() + 1])
            h = np.concatenate([self._run((x @ w[f"in_{way}"] + w[f"gate_{way}"])[at - begin], inside, way) for way in ("ahead", "back")], axis=2)
            out[part] = self._pool(h, inside)[2]
        return out

    def score(self, words: Words) -> np.ndarray:
        """Each text's worst window; 0 for texts without words."""
        starts, owner = words.windows()
        best = np.zeros(len(words.first) - 1, np.float32)
        np.maximum.at(best, owner, self.score_windows(words, starts, owner))
        return best


def _fit(net: Network, rows: np.ndarray, inside: np.ndarray, y: np.ndarray, passes: int, rng, moments: dict, rate: float = 0.01) -> None:
    """Adam over shuffled batches."""
    for _ in range(passes):
        order = rng.permutation(len(y))
        for lo in range(0, len(order), 128):
            b = order[lo:lo + 128]
            _, g = net.gradients(rows[b], inside[b], y[b])
            moments["step"] = step = moments.get("step", 0) + 1
            for name, grad in g.items():
                m, v = moments.setdefault(name, (np.zeros_like(grad), np.zeros_like(grad)))
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                net.weights[name] -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-6)).astype(np.float32)


def train(samples: list[tuple[str | None, int]], seed: int = 7) -> Network:
    """Fit the network to (text, label) pairs.

    Labels are for whole texts, so each text is represented by its most suspicious windows: at first those with the
    words most typical of toxic texts, then those that the network itself finds worst.
    """
    rng = np.random.default_rng(seed)
    batch = pa.record_batch([pa.array([t for t, _ in samples], pa.string())], ["text"])
    y = np.array([label for _, label in samples], np.float32)
    parts = list(texts(batch, chunk_bytes=1 << 62))
    if not parts or not len(parts[0].data):
        return Network(np.empty(0, np.uint64), seed)
    starts, ends, first = word_bounds(parts[0])
    h = span_hashes(parts[0].data, starts, ends, fold_case=True)
    seen, at = np.unique(h, return_inverse=True)
    pairs = np.unique(at * len(y) + np.repeat(np.arange(len(y)), np.diff(first)))
    in_toxic = np.bincount(pairs // len(y), y[pairs % len(y)], len(seen))
    in_all = np.bincount(pairs // len(y), minlength=len(seen))
    common = in_all >= MIN_TEXTS
    net = Network(seen[common], seed)
    words = read_words(parts[0], net.vocabulary)
    odds = np.log((in_toxic[common] + 0.5) / (y.sum() + 1)) - np.log((in_all - in_toxic)[common] + 0.5) + np.log((1 - y).sum() + 1)
    suspicion = np.maximum(np.r_[0, odds], 0)
    starts, owner = words.windows()
    at, inside = words.spread(starts, owner)
    window_scores = (suspicion[words.rows[at, 0]] ** 2 * inside).sum(axis=1)
    moments: dict = {}
    for turn, passes in enumerate((6, 4, 4)):
        if turn:
            window_scores = np.concatenate([net.score_rows(words.rows[at[lo:lo + _SCORED_AT_ONCE]], inside[lo:lo + _SCORED_AT_ONCE])
                                            for lo in range(0, len(at), _SCORED_AT_ONCE)])
        order = np.lexsort((-window_scores, owner))
        begin = np.flatnonzero(np.r_[True, np.diff(owner[order]) > 0])
        rank = np.arange(len(order)) - np.repeat(begin, np.diff(np.r_[begin, len(order)]))
        chosen = order[rank < np.where(y[owner[order]] > 0, 1, 3)]
        _fit(net, words.rows[at[chosen]], inside[chosen], y[owner[chosen]], passes, rng, moments)
    return net


def training_sample(docs: DataFrame, labels: DataFrame, may_train: str, toxic: int = TRAIN_TOXIC,
                    clean: int = TRAIN_CLEAN) -> list[tuple[str | None, int]]:
    """At most ``toxic`` and ``clean`` labelled texts, those with the smallest hashes of their ids."""
    usable = labels.where(may_train).select(F.col("doc_id").alias("_id"), F.col("toxic").alias("_toxic"))
    order = F.xxhash64(F.lit("train"), "_id")
    chosen = usable.where("_toxic = 1").orderBy(order).limit(toxic).unionByName(
        usable.where("_toxic = 0").orderBy(order).limit(clean))
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "_toxic").collect()
    return [(r["text"], r["_toxic"]) for r in sorted(rows, key=lambda r: r["doc_id"])]


def score_documents(docs: DataFrame, net: Network) -> DataFrame:
    """Add ``toxicity`` from 0 to 1 to ``docs``. Null and empty texts score 0; the text is the only input."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch, chunk_bytes=1 << 20):
                score = shared.value.score(read_words(t, shared.value.vocabulary)).astype(np.float64)
                yield pa.record_batch([*t.rows.columns, pa.array(score)], [*names, "toxicity"])

    names = [c for c in docs.columns if c != "toxicity"]
    docs = docs.select(names)
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))
