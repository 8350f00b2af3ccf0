"""Remove passages of 100 bytes or more that occur earlier in the corpus, with suffix arrays.

Every 100-byte string is filed under the smallest hash among its 32-byte parts, so equal strings meet wherever they
stand. Neighbouring strings mostly share that hash and travel as one stretch of text. Stretches whose hash stands
at one place only are left out; the others are dealt into shards, and a suffix array of each shard shows which strings
are equal. Equal stretches, such as those of copied documents, enter the array once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.llm.packed import by_bucket_packed, unpacked
from shiftcast.llm.suffix_arrays import permuted_common_prefixes, suffix_array
from shiftcast.llm.textbytes import Texts, mix, span_hashes, texts, window_hashes
from shiftcast.session import materialize, ship_package

MATCH_BYTES = 100
PART_BYTES = 32
BUCKET_ENTRIES = 2_000_000
SHARD_BYTES = 1_500_000
_CHUNK = 1 << 20
_FLUSH_ENTRIES = 1_000_000
_FLUSH_BYTES = 24 << 20


def stretches(t: Texts, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one key: first start, end of the starts, key, and text. Strings stay in a text.

    ``hashes`` are those of the part at every place.
    """
    n = len(t.data) - MATCH_BYTES + 1
    if n <= 0:
        none = np.empty(0, np.int64)
        return none, none, none.astype(np.uint64), none
    least = hashes
    width, parts = 1, MATCH_BYTES - PART_BYTES + 1
    while 2 * width <= parts:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < parts:
        least = np.minimum(least[:width - parts], least[parts - width:])
    owner = np.repeat(np.arange(len(t.offsets) - 1), np.diff(t.offsets))[:n]
    whole = np.arange(n) + MATCH_BYTES <= t.offsets[owner + 1]
    change = np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])]
    begin = np.flatnonzero(change)
    end = np.r_[begin[1:], n]
    kept = whole[begin]
    begin, end = begin[kept], end[kept]
    return begin, end, least[begin], owner[begin]


def _repeat_key(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which stretches hold their key's part at two places or more. Only those can repeat a string of their own."""
    parts = MATCH_BYTES - PART_BYTES + 1
    first, last = begin, end
    for k in range(parts):  # every string has the part: the first string its first place, the last string its last
        at = begin + (parts - 1 - k)
        first = np.where(hashes[at] == key, at, first)
        at = end - 1 + k
        last = np.where(hashes[at] == key, at, last)
    return first < last


def text_names(t: Texts) -> np.ndarray:
    """A 64-bit name for each text: equal texts have equal names."""
    return mix(span_hashes(t.data, t.offsets[:-1], t.offsets[1:]) + np.diff(t.offsets).astype(np.uint64)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in texts(batch):
            digests = [hashlib.sha256(t.data[a:b]).hexdigest() for a, b in zip(t.offsets[:-1].tolist(), t.offsets[1:].tolist())]
            yield pa.record_batch([t.rows.column("doc_id"), pa.array(np.diff(t.offsets)), pa.array(text_names(t)), pa.array(digests, pa.string())],
                                  ["doc_id", "n_bytes", "name", "sha256"])


def _file_keys(buckets: int):
    """Send each text's keys to buckets; of equal texts a task sends one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries, seen = [], 0, set()

        def flush() -> pa.RecordBatch:
            keys, names, again = (np.concatenate(x) for x in zip(*held))
            return by_bucket_packed(keys % np.uint64(buckets), buckets, keys, names, again)

        for batch in batches:
            for t in texts(batch, chunk_bytes=_CHUNK):
                names = text_names(t)
                fresh = np.array([n not in seen and not seen.add(n) for n in names.tolist()])
                hashes = window_hashes(t.data, PART_BYTES)
                begin, end, key, owner = stretches(t, hashes)
                kept = fresh[owner]
                begin, end, key, owner = begin[kept], end[kept], key[kept], owner[kept]
                held.append((key, names[owner], _repeat_key(hashes, begin, end, key)))
                entries += len(held[-1][0])
                if entries >= _FLUSH_ENTRIES:
                    yield flush()
                    held, entries, seen = [], 0, set()
        if entries:
            yield flush()
    return run


def _repeated_keys(buckets: int):
    """Send the keys that occur twice or more, in one stretch or several, back to the buckets of their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, names, again in unpacked(batches, np.uint64, np.int64, bool):
            order = np.argsort(keys, kind="stable")
            keys, names, again = keys[order], names[order], again[order]
            same = keys[1:] == keys[:-1]
            kept = np.r_[False, same] | np.r_[same, False] | again
            if kept.any():
                names = names[kept]
                yield by_bucket_packed(names.view(np.uint64) % np.uint64(buckets), buckets, names, keys[kept])
    return run


def _keys_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for names, keys in unpacked(batches, np.int64, np.uint64):
        order = np.lexsort((keys, names))
        names, keys = names[order], keys[order]
        new = np.r_[True, (names[1:] != names[:-1]) | (keys[1:] != keys[:-1])]
        names, keys = names[new], keys[new]
        cuts = np.r_[np.flatnonzero(np.r_[True, names[1:] != names[:-1]]), len(names)]
        yield pa.record_batch([pa.array(names[cuts[:-1]]), pa.array([keys[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                              ["name", "keys"])


def _deal(shards: int):
    """Send the stretches with repeated keys to shards; a task sends the bytes of equal stretches once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen = [], 0, np.empty(0, np.uint64)

        def flush() -> pa.RecordBatch:
            shard, *columns = (np.concatenate(x) for x in zip(*held))
            return by_bucket_packed(shard, shards, *columns)

        for batch in batches:
            for t in texts(batch, chunk_bytes=_CHUNK):
                begin, end, key, owner = stretches(t, window_hashes(t.data, PART_BYTES))
                wanted = [np.frombuffer(k, np.uint64) for k in t.rows.column("keys").to_pylist()]
                cuts = np.searchsorted(owner, np.arange(len(wanted) + 1))
                kept = np.concatenate([np.isin(key[a:b], w) for a, b, w in zip(cuts[:-1], cuts[1:], wanted)])
                begin, end, key, owner = begin[kept], end[kept], key[kept], owner[kept]
                if not len(begin):
                    continue
                stop = end + MATCH_BYTES - 1
                name = mix(span_hashes(t.data, begin, stop) + (stop - begin).astype(np.uint64))
                _, first = np.unique(name, return_index=True)
                new = np.zeros(len(name), bool)
                new[first] = ~np.isin(name[first], seen)
                seen = np.union1d(seen, name)
                sent = np.where(new, stop - begin, 0)
                data = np.empty(len(name), object)
                data[:] = [t.data[a:a + n].tobytes() for a, n in zip(begin.tolist(), sent.tolist())]
                docs = t.rows.column("doc_id").to_numpy()[owner]
                held.append((key % np.uint64(shards), name, docs, begin - t.offsets[owner], sent, data))
                size += int(sent.sum()) + 32 * len(name)
                if size >= _FLUSH_BYTES:
                    yield flush()
                    held, size, seen = [], 0, seen[:0]
        if held:
            yield flush()
    return run


def repeated_spans(doc: np.ndarray, place: np.ndarray, stretch: np.ndarray, data: list[bytes]) -> tuple[np.ndarray, ...]:
    """Spans of strings that start earlier elsewhere: document, start and end.

    Row i is the stretch ``data[stretch[i]]`` at ``place[i]`` of document ``doc[i]``.
    """
    rank = np.empty(len(doc), np.int64)
    rank[np.lexsort((place, doc))] = np.arange(len(doc))
    order = np.lexsort((rank, stretch))
    first = order[np.r_[True, np.diff(stretch[order]) > 0]]  # by stretch
    copies = np.setdiff1d(np.arange(len(doc)), first)
    size = np.array([len(x) for x in data])
    spans = [(doc[copies], place[copies], place[copies] + size[stretch[copies]])]

    text = np.frombuffer(b"\0".join(data) + b"\0", np.uint8)
    base = np.r_[0, np.cumsum(size + 1)[:-1]]
    owner = np.repeat(np.arange(len(data)), size + 1)
    offset = np.arange(len(text)) - base[owner]
    starts_string = offset + MATCH_BYTES <= size[owner]
    array = suffix_array(text, MATCH_BYTES)
    group = np.cumsum(~permuted_common_prefixes(text, array, MATCH_BYTES)[array])
    kept = starts_string[array]
    array, group = array[kept], group[kept]
    # The earliest of each group stays; a later place in one stretch is later in the document too.
    home = first[owner[array]]
    order = np.lexsort((place[home] + offset[array], doc[home], group))
    again = array[order[np.r_[False, np.diff(group[order]) == 0]]]
    again.sort()
    if len(again):
        cuts = np.flatnonzero(np.r_[True, np.diff(again) > 1])
        lo, hi = again[cuts], again[np.r_[cuts[1:], len(again)] - 1]
        home = first[owner[lo]]
        spans.append((doc[home], place[home] + offset[lo], place[home] + offset[hi] + MATCH_BYTES))
    return tuple(np.concatenate(x) for x in zip(*spans))


def _match(buckets: int):
    """Build each shard's suffix array and send what it removes back by document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, doc, place, sent, data in unpacked(batches, np.uint64, np.int64, np.int64, np.int64, np.uint8):
            rows = np.flatnonzero(sent)
            names, first = np.unique(name[rows], return_index=True)
            stop = np.cumsum(sent)[rows[first]]
            known = [data[b - n:b].tobytes() for b, n in zip(stop.tolist(), sent[rows[first]].tolist())]
            doc, lo, hi = repeated_spans(doc, place, np.searchsorted(names, name), known)
            if len(doc):
                yield by_bucket_packed(mix(doc.view(np.uint64)) % np.uint64(buckets), buckets, doc, lo, hi)
    return run


def _spans_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping and touching spans of each document."""
    for doc, lo, hi in unpacked(batches, np.int64, np.int64, np.int64):
        order = np.lexsort((lo, doc))
        doc, lo, hi = doc[order], lo[order], hi[order]
        cuts = np.r_[np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]), len(doc)]
        spans = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            reach = np.maximum.accumulate(hi[a:b])
            new = np.flatnonzero(np.r_[True, lo[a + 1:b] > reach[:-1]])
            spans.append(np.stack([lo[a:b][new], reach[np.r_[new[1:], b - a] - 1]], axis=1).tobytes())
        yield pa.record_batch([pa.array(doc[cuts[:-1]]), pa.array(spans, pa.binary())], ["_id", "spans"])


def _cut(keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch):
                rows = []
                for i, raw in enumerate(t.rows.column("spans").to_pylist()):
                    data = t.data[t.offsets[i]:t.offsets[i + 1]]
                    spans = np.frombuffer(raw or b"", np.int64).reshape(-1, 2)
                    kept = np.ones(len(data), bool)
                    for a, b in spans.tolist():
                        kept[a:b] = False
                    left = data[kept].tobytes() if len(spans) else data.tobytes()
                    rows.append((len(data) - len(left), len(spans), hashlib.sha256(left).hexdigest(),
                                 left.decode("utf-8", "ignore")))
                columns = list(zip(*rows))
                names = ["n_removed", "n_spans", "kept_sha256", "kept_text"][:4 if keep_text else 3]
                yield pa.record_batch([t.rows.column("doc_id"), *(pa.array(c) for c in columns[:len(names)])], ["_id", *names])
    return run


def remove_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Remove each byte covered by a ``MATCH_BYTES`` string that also starts earlier in the corpus.

    ``docs`` has ``doc_id``, unique and not null, and ``text``; earlier means a smaller doc_id, or a smaller place in
    the same text. Strings never cross texts and are judged on the input. Returns one row per document: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` of what is left and, with ``keep_text``,
    ``kept_text``, without characters that the cut splits, or null where nothing was removed. Null texts count as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sized = materialize(docs.mapInArrow(_describe, "doc_id long, n_bytes long, name long, sha256 string"), "text-digests")
    # Of equal texts only the first is searched: all strings of the others start earlier.
    firsts = sized.where(F.col("n_bytes") >= MATCH_BYTES).groupBy("name").agg(F.min("doc_id").alias("first_id"))
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(ceil(total * 2 / (MATCH_BYTES - PART_BYTES) / BUCKET_ENTRIES), spark.sparkContext.defaultParallelism)
    deal = lambda df, n: df.repartition(n, "bucket").sortWithinPartitions("bucket")
    packed = lambda n: "bucket int, " + ", ".join(f"c{i} binary" for i in range(n))
    keys = deal(docs.mapInArrow(_file_keys(buckets), packed(3)), buckets).mapInArrow(_repeated_keys(buckets), packed(2))
    keys = deal(keys, buckets).mapInArrow(_keys_by_text, "name long, keys binary")
    searched = keys.join(firsts, "name").select(F.col("first_id").alias("doc_id"), "keys")
    held = materialize(docs.join(searched, "doc_id"), "texts-with-repeats")

    n_keys = (held.agg(F.sum(F.octet_length("keys"))).first()[0] or 0) // 8
    shards = max(1, ceil(n_keys * 1.5 * MATCH_BYTES / SHARD_BYTES))
    spans = deal(held.mapInArrow(_deal(shards), packed(5)), shards).mapInArrow(_match(buckets), packed(3))
    spans = deal(spans, buckets).mapInArrow(_spans_by_document, "_id long, spans binary")
    cut = (held.join(spans, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "spans")
           .mapInArrow(_cut(keep_text), "_id long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text string" * keep_text))

    copy = F.col("doc_id") > F.col("first_id")
    rest = [F.when(copy, "").otherwise(F.col("kept_text")).alias("kept_text")] * keep_text
    return (sized.join(firsts, "name", "left").join(cut, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, F.lit(hashlib.sha256().hexdigest())).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"), *rest))
