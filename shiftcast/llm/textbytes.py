"""Vectorised work on the UTF-8 bytes of text columns inside Arrow batches.

Words are runs of bytes other than space and tab to carriage return, so every position, length and
hash comes from array operations on the bytes, without a Python object per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_HASH_BLOCK = 1 << 17
_LONG_SPAN = 256
_BASE = 0x9E3779B97F4A7C15

IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_VALUES_FOLDED = _VALUES.copy()
_VALUES_FOLDED[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]


@dataclass
class Texts:
    """Some rows of a batch: their bytes end to end, and where each text begins (one more entry than rows)."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def texts(batch: pa.RecordBatch, column: str = "text", chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a batch into runs of rows of at most ``chunk_bytes`` of text, or one longer text. Null counts as empty."""
    col = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
    offsets = np.frombuffer(col.buffers()[1], np.int64)[col.offset:col.offset + len(col) + 1]
    raw = col.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(col):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + chunk_bytes, "right")) - 1)
        yield Texts(batch.slice(lo, hi - lo), data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def word_bounds(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more entry than texts)."""
    inside = IN_WORD[t.data]
    if not inside.size:
        none = np.empty(0, np.int64)
        return none, none, np.zeros(len(t.offsets), np.int64)
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[t.offsets[t.offsets < inside.size]] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[t.offsets[t.offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, t.offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(2 * _HASH_BLOCK, n)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = both[0], both[1]
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, in order of start; ``fold_case`` equates A-Z with a-z.

    Prefix sums of a polynomial hash give every span in two lookups. Blocks keep the arrays small. That hash clashes for
    long spans that alternate in certain regular ways, so spans of ``_LONG_SPAN`` bytes or more get a standard digest.
    """
    out = np.empty(len(starts), np.uint64)
    values = _VALUES_FOLDED if fold_case else _VALUES
    lo = 0
    while lo < len(starts):
        at = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, at + _HASH_BLOCK, "right")))
        block = data[at:ends[hi - 1]]
        up, down = _power_tables(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values[block] * up[:len(block)], out=sums[1:])
        s = starts[lo:hi] - at
        out[lo:hi] = (sums[ends[lo:hi] - at] - sums[s]) * down[s]
        lo = hi
    out = mix(out)
    for i in np.flatnonzero(ends - starts >= _LONG_SPAN).tolist():
        span = data[starts[i]:ends[i]]
        span = _FOLDED[span] if fold_case else np.ascontiguousarray(span)
        out[i] = int.from_bytes(hashlib.blake2b(span, digest_size=8).digest(), "little")
    return out


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from every position that has so many; equal to ``span_hashes`` of them.

    ``width`` is less than ``_LONG_SPAN``.
    """
    out = np.empty(max(len(data) - width + 1, 0), np.uint64)
    up, down = _power_tables(_HASH_BLOCK + width + 1)
    for lo in range(0, len(out), _HASH_BLOCK):
        block = data[lo:lo + _HASH_BLOCK + width - 1]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_VALUES[block] * up[:len(block)], out=sums[1:])
        n = len(block) - width + 1
        out[lo:lo + n] = (sums[width:] - sums[:n]) * down[:n]
    return mix(out)
