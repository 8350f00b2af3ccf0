"""Find passages of a text that repeat themselves word for word, such as a looping model or a stuck export writes.

A run with period p holds two neighbouring multiples of p, so a grid with p's step finds it, and the grids of all periods
have about n log n places. Where the words a period apart are equal, common prefixes and suffixes give both ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftcast.llm.common_prefixes import CommonPrefixes
from shiftcast.llm.textbytes import IN_WORD, texts, word_bounds
from shiftcast.session import ship_package

MIN_WORDS = 12
_PLACES_AT_ONCE = 1 << 21


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number the words of some texts from 0; equal words get equal numbers."""
    offsets = np.r_[0, np.cumsum(ends - starts)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[IN_WORD[data]])])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def equal_on_grids(letters: np.ndarray, base: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, period and place of every grid point whose letter is equal to the one a period later.

    Text t has the letters from ``base[t]`` on, ``n[t]`` of them. Short periods use wider grids, since runs have
    ``least`` letters at least.
    """
    periods = n // 2 * (n >= least)
    text = np.repeat(np.arange(len(n)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = period * np.maximum(1, least // 2 // period)
    count = (n[text] - 1 - period) // step + 1
    before = np.r_[0, np.cumsum(count)]
    lo = 0
    while lo < len(text):
        hi = max(lo + 1, int(np.searchsorted(before, before[lo] + _PLACES_AT_ONCE, "right")) - 1)
        of = np.repeat(np.arange(lo, hi), count[lo:hi])
        at = base[text[of]] + step[of] * (np.arange(len(of)) - (before[of] - before[lo]))
        equal = np.flatnonzero(letters[at] == letters[at + period[of]])
        yield text[of[equal]], period[of[equal]], at[equal]
        lo = hi


def runs(words: np.ndarray, first: np.ndarray, least: int = MIN_WORDS) -> np.ndarray:
    """Text, start, length and smallest period of every run, sorted; ``first`` cuts ``words`` into texts.

    A run has at least ``least`` words and two periods, and no neighbouring word continues it.
    """
    n = np.diff(first)
    base = first[:-1] + np.arange(len(n))
    length = len(words) + len(n)
    letters = np.zeros(length, np.int64)  # a 0 ends each text
    owner = np.repeat(np.arange(len(n)), n + 1)
    letters[np.arange(len(words)) + np.repeat(np.arange(len(n)), n)] = words + 1
    found = []
    ahead = back = None
    for text, period, at in equal_on_grids(letters, base, n, least):
        if ahead is None and len(at):
            ahead = CommonPrefixes(letters, owner)
            back = CommonPrefixes(np.r_[letters[-2::-1], 0], len(n) - 1 - owner[::-1])
        if len(at):
            start = at + 1 - back(length - 2 - at, length - 2 - at - period)
            end = at + period + ahead(at, at + period)
            run = end - start >= np.maximum(least, 2 * period)
            found.append(np.stack([text, start - base[text], end - start, period])[:, run])
    if not found:
        return np.empty((4, 0), np.int64)
    # A stretch that also has a multiple of its period was found with both.
    every = np.concatenate(found, axis=1)
    every = every[:, np.lexsort((every[3], every[2], every[1], every[0]))]
    new = np.r_[True, (every[:3, 1:] != every[:3, :-1]).any(axis=0)]
    every = every[:, new[:every.shape[1]]]
    return every[:, np.lexsort((every[3], every[1], every[0]))]


def repeated_words(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words lie in a run after its first period."""
    text, start, length, period = found
    change = np.zeros(first[-1] + 1, np.int64)
    np.add.at(change, first[text] + start + period, 1)
    np.add.at(change, first[text] + start + length, -1)
    return np.cumsum(change)[:-1] > 0


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with single spaces between them."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[kept]
    ends = ends[kept]
    size = ends - starts[kept]
    spaced = np.r_[text[1:] == text[:-1], False][:len(text)]
    out = np.where(IN_WORD[data], data, 0x20).astype(np.uint8)
    change = np.zeros(len(data) + 2, np.int8)
    change[starts[kept]] += 1
    np.add.at(change, ends + spaced, -1)  # a word with a successor takes the white space after it along
    sizes = np.bincount(text, size + spaced, len(first) - 1).astype(np.int64)
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out[np.cumsum(change[:len(data)]) > 0])])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text, and keep each run's first period only.

    ``docs`` has ``doc_id`` and ``text``. Words are separated by white space. Returns ``doc_id``, ``runs`` (``start`` as a
    word number from 0, ``length`` and ``period`` in words; by start, then period) and ``collapsed``, the words kept with
    single spaces between them. Null and empty texts have no runs and collapse to an empty text. One row per input row.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch):
                starts, ends, first = word_bounds(t)
                found = runs(word_numbers(t.data, starts, ends), first)
                offsets = np.searchsorted(found[0], np.arange(len(first))).astype(np.int32)
                fields = pa.StructArray.from_arrays([pa.array(c) for c in found[1:]], ["start", "length", "period"])
                yield pa.record_batch([t.rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), fields),
                                       _joined(t.data, starts, ends, first, ~repeated_words(found, first))],
                                      ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
