"""Quality rules as a short-circuit cascade.

Every text gets its base statistics. Those that pass the base rules go through the others, cheapest rejection first:
cost and selectivity of each rule are measured on a sample, and a text that one rule rejects skips the rest. The
order changes the time, never the verdict.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.llm.textbytes import IN_WORD, Texts, mix, span_hashes, texts, word_bounds
from shiftcast.session import ship_package

SAMPLE_ROWS = 1_000
MIN_WORDS = 50
MAX_REPEAT_PCT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
MAX_CAPITALS = 0.5
MIN_COMPRESSED = 0.15

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True entries between each two offsets."""
    return np.diff(np.r_[0, np.cumsum(mask, dtype=np.int64)][offsets])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    s = np.sort(keys)
    twice = s[1:][s[1:] == s[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def base_stats(t: Texts) -> dict[str, np.ndarray]:
    """Counts per text: words, their code points, symbols, repeated lines, and words in repeated three-word windows."""
    starts, ends, first = word_bounds(t)
    n = np.diff(first)
    owner = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    h = mix(span_hashes(t.data, starts, ends) + owner * np.uint64(0xD1342543DE82EF95))
    repeats = np.zeros(len(h), bool)
    if len(h) > 2:
        same = np.flatnonzero(owner[2:] == owner[:-2])
        windows = same[_repeated(mix(mix(h[same]) + mix(h[same + 1] + np.uint64(1)) * np.uint64(3) + h[same + 2]))]
        for k in range(3):
            repeats[windows + k] = True

    breaks = np.flatnonzero(t.data == 10)
    begin = np.union1d(t.offsets[:-1], breaks + 1)
    begin = begin[begin < len(t.data)]
    end = np.minimum(np.r_[begin[1:], len(t.data)], np.r_[breaks, len(t.data)][np.searchsorted(breaks, begin)])
    worded = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[worded], end[worded]
    line_owner = np.searchsorted(t.offsets, begin, "right") - 1
    lines = mix(span_hashes(t.data, begin, end) + line_owner.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    _, kept = np.unique(lines, return_index=True)
    per_text = lambda rows: np.bincount(line_owner[rows], minlength=len(n))
    return {"n_words": n, "word_chars": _count(IN_WORD[t.data] & ((t.data & 0xC0) != 0x80), t.offsets),
            "n_symbols": _count(_SYMBOL[t.data], t.offsets),
            "n_dup_lines": per_text(slice(None)) - per_text(kept), "n_repeat_words": _count(repeats, first),
            "n_lines": per_text(slice(None))}


def _symbols(t: Texts, stats: dict, rows: np.ndarray) -> np.ndarray:
    return stats["n_symbols"][rows] > MAX_SYMBOLS_PER_WORD * stats["n_words"][rows]


def _duplicate_lines(t: Texts, stats: dict, rows: np.ndarray) -> np.ndarray:
    return stats["n_dup_lines"][rows] > MAX_DUPLICATE_LINES * stats["n_lines"][rows]


def _each(t: Texts, rows: np.ndarray) -> Iterator[np.ndarray]:
    return (t.data[t.offsets[i]:t.offsets[i + 1]] for i in rows.tolist())


def _capitals(t: Texts, stats: dict, rows: np.ndarray) -> np.ndarray:
    share = [(np.count_nonzero(_CAPITAL[b]), np.count_nonzero(_LETTER[b])) for b in _each(t, rows)]
    return np.array([capitals > MAX_CAPITALS * letters for capitals, letters in share], bool)


def _compressible(t: Texts, stats: dict, rows: np.ndarray) -> np.ndarray:
    return np.array([len(zlib.compress(b, 1)) < MIN_COMPRESSED * len(b) for b in _each(t, rows)], bool)


#: Each rule says which of the given rows it rejects.
RULES: dict[str, Callable[[Texts, dict, np.ndarray], np.ndarray]] = {
    "symbols": _symbols, "duplicate_lines": _duplicate_lines, "capitals": _capitals, "compressible": _compressible}


def _base_failed(stats: dict) -> np.ndarray:
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PCT * stats["n_words"])


def _measure(sample_rows: int):
    """Time the rules on a task's first texts that pass the base rules, and report each rule's rejections per second."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rejected, seconds, seen = dict.fromkeys(RULES, 0), dict.fromkeys(RULES, 1e-9), 0
        for batch in batches:
            for t in texts(batch.slice(0, sample_rows - seen)):
                stats = base_stats(t)
                rows = np.flatnonzero(~_base_failed(stats))
                for name, rule in RULES.items():
                    began = time.perf_counter()
                    rejected[name] += int(np.count_nonzero(rule(t, stats, rows)))
                    seconds[name] += time.perf_counter() - began
            seen += batch.num_rows
            if seen >= sample_rows:
                break
        if seen:
            yield pa.record_batch([pa.array(list(RULES)), pa.array([rejected[name] / seconds[name] for name in RULES])], ["rule", "gain"])
        for _ in batches:  # the worker expects its input to be read to the end
            pass
    return run


def order_rules(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules by rejected texts per second, most first, as the first task with rows finds them on ``sample_rows`` texts."""
    measured = docs.select("text").mapInArrow(_measure(sample_rows), "rule string, gain double").take(len(RULES))
    gain = {r["rule"]: r["gain"] for r in measured}
    return sorted(RULES, key=lambda name: -gain.get(name, 0.0))


def _judge(order: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch):
                stats = base_stats(t)
                failed = _base_failed(stats)
                reason = np.where(failed, "base", None).astype(object)
                rows = np.flatnonzero(~failed)
                for name in order:
                    rejected = RULES[name](t, stats, rows)
                    reason[rows[rejected]] = name
                    rows = rows[~rejected]
                yield pa.record_batch(
                    [t.rows.column("doc_id"), *(pa.array(stats[s].astype(np.int64)) for s in STATS), pa.array(failed),
                     pa.array([r is None for r in reason]), pa.array(reason.tolist(), pa.string())],
                    ["doc_id", *STATS, "base_failed", "kept", "rejected_by"])
    return run


def quality_verdicts(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Judge every text of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, the five counts of ``base_stats``, ``base_failed`` (under 50 words, or
    over half of them repeated), ``kept``, and ``rejected_by``, the first rule of the cascade that failed. Null and
    empty texts have no words and fail. ``sample_rows`` texts set the order of the rules. Since times are measured, a text
    that several rules reject can get another ``rejected_by`` in another run; ``kept`` stays the same.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_judge(order_rules(docs, sample_rows)), "doc_id long, " + ", ".join(f"{s} long" for s in STATS)
                           + ", base_failed boolean, kept boolean, rejected_by string")
