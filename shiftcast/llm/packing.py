"""Pack tokenised documents into sequences of one length by column generation.

Documents are cut into whole sequences and a rest. How the rests combine is a cutting-stock problem over the
histogram of their lengths: a linear program chooses how often to use each pattern of lengths, and a knapsack over
its prices finds the next pattern worth adding. Only the histogram, a few hundred counts, reaches the Spark driver.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.llm.textbytes import Texts, span_hashes, texts, word_bounds
from shiftcast.session import materialize, ship_package

SEQUENCE_TOKENS = 2_048
LENGTH_CLASSES = 256
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
_KNOWN_WORDS = 1_000_000
_GAP = 5e-4
_SHORT, _BUNDLE = 8, 32  # in units of length: what counts as a short piece, and how much a bundle of them holds


class WordTokens:
    """Token ids of texts, with each distinct word tokenised once.

    The tokenizer never joins characters across white space, so a text's ids are those of its words in a row. Words
    are known by hash; after ``_KNOWN_WORDS`` of them the memory starts afresh.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self._forget()

    def _forget(self) -> None:
        self.known, self.slots = np.empty(0, np.uint64), np.empty(0, np.int32)  # sorted word hashes and their places
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        ids = [e.ids for e in found]
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum([len(i) for i in ids])]
        self.ids = np.r_[self.ids, np.fromiter((x for i in ids for x in i), np.int32)]

    def encode(self, t: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``END_ID``, and where each text begins (one more entry than texts)."""
        starts, ends, first = word_bounds(t)
        hashes, at, back = np.unique(span_hashes(t.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > _KNOWN_WORDS:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.searchsorted(self.known, hashes, "right") == place)
        for lo in range(0, len(new), 50_000):
            self._learn([t.data[starts[i]:ends[i]].tobytes() for i in at[new[lo:lo + 50_000]].tolist()])
        self.slots = np.insert(self.slots, place[new], np.arange(len(self.known), len(self.known) + len(new)))
        self.known = np.insert(self.known, place[new], hashes[new])
        ids, done = _in_a_row(self.ids, self.starts, self.slots[np.searchsorted(self.known, hashes)][back])
        text_ends = done[first]
        offsets = text_ends + np.arange(len(text_ends))
        out = np.full(offsets[-1], END_ID, np.int32)
        inside = np.ones(len(out), bool)
        inside[offsets[1:] - 1] = False
        out[inside] = ids
        return out, offsets


def _in_a_row(ids: np.ndarray, starts: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some items end to end, and where each begins; item i has ``ids[starts[i]:starts[i + 1]]``."""
    lengths = starts[items + 1] - starts[items]
    done = np.r_[0, np.cumsum(lengths)]
    return ids[np.arange(done[-1]) + np.repeat(starts[items] - done[:-1], lengths)], done


@functools.cache
def word_tokens(path: str, special_as_text: bool = False) -> WordTokens:
    """One per worker process, so that later tasks know the words of earlier ones.

    Special tokens written out in a text get their own ids, as the tokenizer has it, unless ``special_as_text``.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a worker for every core
    return WordTokens(path, special_as_text)


def _cut(path: str, size: int, unit: int, keep_ids: bool):
    """Tokenise and cut: whole sequences and a rest per text, ranked by length class within the task.

    The class of a short piece is its length, that of others follows from their length in units, rounded up.
    """
    short = _SHORT * unit
    classes = short + LENGTH_CLASSES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, ranks = word_tokens(path), TaskContext.get().partitionId(), np.zeros(classes, np.int64)
        for batch in batches:
            for t in texts(batch):
                ids, offsets = tokens.encode(t)
                total = np.diff(offsets)
                count = -(-total // size)
                of = np.repeat(np.arange(len(total)), count)
                start = (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)) * size
                length = np.minimum(size, total[of] - start)
                lo = (offsets[of] + start).tolist()
                blocks = [ids[a:a + n] for a, n in zip(lo, length.tolist())]
                kind = np.where(length <= short, length, short - (-length // unit))
                order = np.argsort(kind, kind="stable")
                seen = np.bincount(kind, minlength=classes)
                rank = np.empty(len(kind), np.int64)
                rank[order] = np.arange(len(kind)) - np.repeat(np.cumsum(seen) - seen, seen)
                rank += ranks[kind]
                ranks += seen
                columns = {"doc_id": t.rows.column("doc_id").take(pa.array(of)), "start": start, "length": length,
                           "ids_crc32": np.array([zlib.crc32(b.astype("<u4").tobytes()) for b in blocks], np.int64),
                           "doc_tokens": total[of], "task": np.full(len(of), task), "kind": kind.astype(np.int32), "rank": rank}
                if keep_ids:
                    columns["ids"] = pa.array(blocks, pa.list_(pa.int32()))
                yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))
    return run


def best_pattern(prices: np.ndarray, units: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths that fits (an unbounded knapsack), as a count per length."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = np.searchsorted(units, room, "right")
        if fits:
            value = best[room - units[:fits]] + prices[:fits]
            if value.max() > best[room]:
                last[room] = value.argmax()
                best[room] = value[last[room]]
    pattern, room = np.zeros(len(units), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= units[last[room]]
    return best[capacity], pattern


def solve_patterns(units: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every length is used exactly as often as it occurs.

    ``units`` ascends. Column generation runs until the linear program is within ``_GAP`` of its bound; uses are
    rounded down, and what that leaves is filled largest first.
    """
    columns = np.diag(capacity // units)
    inverse = np.diag(1 / (capacity // units))
    uses = inverse @ counts
    while len(units):
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(prices, units, capacity)
        if value <= 1 + 1e-9 or prices @ counts / value >= (1 - _GAP) * uses.sum():
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        row = inverse[out] / step[out]
        uses = np.maximum(uses - ratio[out] * step, 0)
        uses[out] = ratio[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        columns[:, out] = pattern
    left, chosen = counts.copy(), []
    for j in np.argsort(-uses, kind="stable").tolist():
        used = columns[:, j] > 0
        times = int(min(np.floor(uses[j] + 1e-6), (left[used] // columns[used, j]).min()))
        if times > 0:
            chosen.append((columns[:, j].copy(), times))
            left -= times * columns[:, j]
    while left.any():
        pattern, room = np.zeros(len(units), np.int64), capacity
        for i in range(len(units) - 1, -1, -1):
            pattern[i] = min(left[i], room // units[i])
            room -= pattern[i] * units[i]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        chosen.append((pattern, times))
        left -= times * pattern
    return chosen


def _slots(spark, kinds: np.ndarray, units: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[DataFrame, int]:
    """Which places of each kind go to which containers of some capacity, and how many containers there are."""
    slots, taken, containers = [], np.zeros(len(units), np.int64), 0
    for pattern, times in solve_patterns(units, counts, capacity):
        for i in np.flatnonzero(pattern).tolist():
            end = taken[i] + int(pattern[i]) * times
            slots.append((int(kinds[i]), int(taken[i]), int(end), containers, times))
            taken[i] = end
        containers += times
    return spark.createDataFrame(slots, "_kind int, _from long, _to long, _first long, _times long"), containers


def _seat(pieces: DataFrame, slots: DataFrame, name: str, how: str) -> DataFrame:
    """Add the container in which each piece's place lies."""
    here = (F.col("kind") == F.col("_kind")) & (F.col("_place") >= F.col("_from")) & (F.col("_place") < F.col("_to"))
    return (pieces.join(F.broadcast(slots), here, how)
            .withColumn(name, F.col("_first") + (F.col("_place") - F.col("_from")) % F.col("_times")).drop(*slots.columns))


def pack(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Cut every document into pieces and place them in sequences of at most ``size`` tokens with little padding.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer_dir`` holds the tokenizer file on every executor and defaults to
    TOKENIZER_DIR. A document's ids end with ``END_ID``, so null and empty texts have that one. Returns a row per
    piece: ``doc_id``, ``start`` and ``length`` within the document's ids, ``ids_crc32`` (of little-endian unsigned
    32-bit ids), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` if ``keep_ids``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    unit = -(-size // LENGTH_CLASSES)
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, kind int, rank long"
              + ", ids array<int>" * keep_ids)
    pieces = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                         .mapInArrow(_cut(path, size, unit, keep_ids), schema), "pieces")
    by_task = pieces.groupBy("kind", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("kind").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.select("kind", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    histogram = pieces.groupBy("kind").count().orderBy("kind").collect()
    kinds = np.array([r["kind"] for r in histogram], np.int64)
    counts = np.array([r["count"] for r in histogram], np.int64)

    # Short pieces fill bundles to the token, and a bundle is placed like a piece of its size.
    short = _SHORT * unit
    is_short = kinds <= short
    bundles, n_bundles = _slots(spark, kinds[is_short], kinds[is_short], counts[is_short], _BUNDLE * unit)
    bundle_kind = short + _BUNDLE
    pieces_of_that_size = int(counts[kinds == bundle_kind].sum())
    sizes = np.bincount(kinds[~is_short] - short, counts[~is_short], LENGTH_CLASSES + 1).astype(np.int64)
    sizes[_BUNDLE] += n_bundles
    units = np.flatnonzero(sizes)
    slots, _ = _slots(spark, units + short, units, sizes[units], size // unit)

    place = F.col("rank") + F.col("_before")
    bundled = _seat(pieces.join(by_task, ["kind", "task"]).withColumn("_place", place), bundles, "_bundle", "left")
    in_bundle = F.col("_bundle").isNotNull()
    placed = _seat(bundled.withColumn("kind", F.when(in_bundle, bundle_kind).otherwise(F.col("kind")))
                   .withColumn("_place", F.when(in_bundle, F.col("_bundle") + pieces_of_that_size).otherwise(F.col("_place"))), slots, "sequence_id", "inner")
    inside = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "task", "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * keep_ids)
