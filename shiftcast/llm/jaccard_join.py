"""Similarity join on word shingles: which texts share at least a given part of their five-word windows.

The join is exact up to 64-bit hash collisions. It narrows the work in steps that lose no link:

1. Texts with the same set of shingles form one class and count once.
2. Two linked sets share shingles among the smallest hashes of each. Those are counted across the corpus, and of
   each set only the rarest few are kept; a linked pair has one of them in common. Common passages drop out here.
3. Sets that share a rare shingle, directly or through others, form a family. A large family is dealt out in
   pairs of blocks, so that no task holds it whole.
4. Within a block pair a token-group matrix does the join: similar sets are put into groups, the matrix holds the
   union of each group's shingles, and only groups that a set can overlap enough are opened and compared exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.llm.graph import components
from shiftcast.llm.packed import by_bucket_packed, unpacked
from shiftcast.llm.textbytes import Texts, mix, span_hashes, texts, word_bounds
from shiftcast.session import materialize, ship_package

SHINGLE_WORDS = 5
THRESHOLD_PCT = 80
BUCKET_ENTRIES = 2_000_000
BLOCK_SETS = 2_000
GROUP_SETS = 32
_SKETCH_PCT = 40
_FLUSH_ENTRIES = 1_500_000


def shingle_sets(t: Texts, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, with A-Z folded to lower case.

    A text with fewer than ``width`` words has its whole sequence as one shingle; one without words has none.
    """
    starts, ends, first = word_bounds(t)
    h = span_hashes(t.data, starts, ends, fold_case=True)
    rolled = np.zeros(max(len(h) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = mix(rolled + h[k:k + len(rolled)])
    out = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo >= width:
            s = np.sort(rolled[lo:hi - width + 1])
            out.append(s[np.r_[True, s[1:] != s[:-1]]])
        elif hi > lo:
            whole = np.array([hi - lo], np.uint64)
            for k in range(lo, hi):
                whole = mix(whole + h[k:k + 1])
            out.append(whole)
        else:
            out.append(h[:0])
    return out


def set_id(s: np.ndarray) -> int:
    """A 64-bit name for a set: equal sets have equal names."""
    return int(mix(np.array([s.sum() + np.uint64(len(s)), mix(s).sum()], np.uint64)).view(np.int64).sum()) if len(s) else 0


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in texts(batch):
            sets = shingle_sets(t)
            yield pa.record_batch([t.rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([set_id(s) for s in sets], pa.int64())], ["doc_id", "n_shingles", "set_id"])


def _sketch_size(n: int | np.ndarray, pct: int) -> int | np.ndarray:
    """How many of its smallest hashes a set of ``n`` shows: more than it can have outside a set it links to."""
    return -(-n * min(100, max(_SKETCH_PCT, 2 * (100 - pct))) // 100)


@cache
def _least_shared(n: int, pct: int) -> int:
    """How many of its sketched shingles a set of ``n`` shares at least with the sketch of any set it links to.

    Rounding makes the bound of some larger sizes lower than that of smaller ones, so all sizes it can link to count.
    """
    sizes = np.arange(-(-n * pct // 100), n * 100 // pct + 1)
    return int((_sketch_size(sizes, pct) - sizes * (100 - pct) // 100).min())


def _sketches(buckets: int, pct: int):
    """Send the smallest hashes of every set to buckets by hash, packed into a few binary rows per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple[np.ndarray, int, int]] = []
        entries = 0

        def flush() -> pa.RecordBatch:
            sizes = [len(h) for h, _, _ in held]
            hashes = np.concatenate([h for h, _, _ in held])
            sets = np.repeat(np.array([s for _, s, _ in held], np.int64), sizes)
            lengths = np.repeat(np.array([n for _, _, n in held], np.int32), sizes)
            return by_bucket_packed(hashes % np.uint64(buckets), buckets, hashes, sets, lengths)

        for batch in batches:
            for t in texts(batch):
                for s in shingle_sets(t):
                    if len(s) and (name := set_id(s)) not in seen:
                        seen.add(name)
                        held.append((s[:_sketch_size(len(s), pct)], name, len(s)))
                        entries += len(held[-1][0])
                if entries >= _FLUSH_ENTRIES:
                    yield flush()
                    seen, held, entries = set(), [], 0
        if held:
            yield flush()
    return run


def _count_sketched(buckets: int):
    """Of the sketched shingles keep those in two or more sets, with that number, and send them back by set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, sets, lengths in unpacked(batches, np.uint64, np.int64, np.int32):
            order = np.lexsort((sets, hashes))
            hashes, sets, lengths = hashes[order], sets[order], lengths[order]
            new = np.r_[True, (hashes[1:] != hashes[:-1]) | (sets[1:] != sets[:-1])]
            hashes, sets, lengths = hashes[new], sets[new], lengths[new]
            at = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            counts = np.diff(np.r_[at, len(hashes)])
            counts = np.repeat(counts, counts)
            kept = counts > 1
            if kept.any():
                sets = sets[kept]
                yield by_bucket_packed(sets.view(np.uint64) % np.uint64(buckets), buckets, hashes[kept], sets, lengths[kept],
                              counts[kept].astype(np.int64))
    return run


def _rarest(pct: int):
    """Keep the shared shingles among the rarest few of each set's sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, sets, lengths, counts in unpacked(batches, np.uint64, np.int64, np.int32, np.int64):
            order = np.lexsort((hashes, counts, sets))
            hashes, sets, lengths = hashes[order], sets[order], lengths[order]
            at = np.flatnonzero(np.r_[True, sets[1:] != sets[:-1]])
            shared = np.diff(np.r_[at, len(sets)])
            n = lengths[at].astype(np.int64)
            sketch = _sketch_size(n, pct)
            least = np.array([_least_shared(x, pct) for x in n.tolist()])
            # The unshared ones are the rarest; what is left of the prefix goes to the shared ones.
            room = sketch - least + 1 - (sketch - shared)
            kept = np.arange(len(sets)) - np.repeat(at, shared) < np.repeat(room, shared)
            yield pa.record_batch([pa.array(hashes[kept].view(np.int64)), pa.array(sets[kept])], ["token", "set_id"])
    return run


class _Union:
    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)


class TokenGroupMatrix:
    """Which groups, and inside them which sets, hold each shingle."""

    def __init__(self, sets: list[np.ndarray], group_sets: int = GROUP_SETS):
        self.sizes = np.array([len(s) for s in sets])
        order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))  # similar sets share a minimum
        self.groups = [np.array(order[i:i + group_sets]) for i in range(0, len(order), group_sets)]
        self.smallest = np.array([self.sizes[g].min() for g in self.groups])
        self.inside = [_inverted([sets[i] for i in g.tolist()]) for g in self.groups]
        self.tokens, self.starts, self.owners = _inverted([tokens for tokens, _, _ in self.inside])

    def overlaps(self, s: np.ndarray) -> np.ndarray:
        """Shingles of ``s`` in each group's union: no member can share more."""
        return _hits(s, self.tokens, self.starts, self.owners, len(self.groups))

    def open(self, group: int, s: np.ndarray) -> np.ndarray:
        """Shingles of ``s`` in each member of a group."""
        return _hits(s, *self.inside[group], len(self.groups[group]))


def _inverted(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    at = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
    return tokens[at], np.r_[at, len(tokens)], owners


def _hits(s: np.ndarray, tokens: np.ndarray, starts: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    i = np.minimum(np.searchsorted(tokens, s), len(tokens) - 1)
    i = i[tokens[i] == s]
    lengths = starts[i + 1] - starts[i]
    ends = np.cumsum(lengths)
    flat = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[i] - ends + lengths, lengths)
    return np.bincount(owners[flat], minlength=n)


def linked(queries: list[np.ndarray], members: list[np.ndarray], pct: int = THRESHOLD_PCT,
           same: bool = False) -> list[tuple[int, int]]:
    """Links that connect all queries and members with a Jaccard similarity of ``pct`` or more.

    Returns (query, member) pairs: enough for the connected parts, not every pair. ``same`` says that both lists
    are the same sets.
    """
    matrix = TokenGroupMatrix(members)
    shift = 0 if same else len(queries)
    union, links = _Union(len(queries) + (0 if same else len(members))), []
    for q, s in enumerate(queries):
        most = matrix.overlaps(s)
        # 100 * shared >= pct * (a + b - shared), with the group's smallest set as b
        for g in np.flatnonzero((100 + pct) * most >= pct * (len(s) + matrix.smallest)).tolist():
            ids = matrix.groups[g]
            if all(union.find(q) == union.find(int(m) + shift) for m in ids):
                continue
            shared = matrix.open(g, s)
            for m in ids[(100 + pct) * shared >= pct * (len(s) + matrix.sizes[ids])].tolist():
                if union.find(q) != union.find(m + shift):
                    union.join(q, m + shift)
                    links.append((q, m))
    return links


def _link_blocks(pct: int):
    """Join each pair of blocks; rows come sorted by family, the two blocks and the side."""
    def solve(sides: dict[int, list[tuple[int, np.ndarray]]], same: bool) -> pa.RecordBatch:
        left, right = sides[0], sides[0] if same else sides[1]
        pairs = linked([s for _, s in left], [s for _, s in right], pct, same) if left and right else []
        return pa.record_batch([pa.array([left[q][0] for q, _ in pairs], pa.int64()),
                                pa.array([right[m][0] for _, m in pairs], pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sides = None, defaultdict(list)
        for batch in batches:
            for t in texts(batch):
                keys = zip(*(t.rows.column(c).to_pylist() for c in ("family", "i", "j", "side", "set_id")))
                for (family, i, j, side, name), s in zip(keys, shingle_sets(t)):
                    if key != (family, i, j):
                        if key:
                            yield solve(sides, key[1] == key[2])
                        key, sides = (family, i, j), defaultdict(list)
                    if set_id(s) == name:  # else another text under a repeated doc_id
                        sides[side].append((name, s))
        if key:
            yield solve(sides, key[1] == key[2])
    return run


def jaccard_components(docs: DataFrame, threshold_pct: int = THRESHOLD_PCT) -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of ``threshold_pct`` percent or more.

    ``docs`` has ``doc_id`` (a long) and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the smallest doc_id reachable by links.
    Null and empty texts, and texts of white space alone, have no shingles and are linked with nothing. Rows that
    repeat a doc_id each keep their own row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sizes = materialize(docs.mapInArrow(_describe, "doc_id long, n_shingles long, set_id long"), "shingle-counts")
    classes = (sizes.where("n_shingles > 0").groupBy("set_id")
               .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n")))
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(1, ceil(_sketch_size(total, threshold_pct) / BUCKET_ENTRIES), spark.sparkContext.defaultParallelism)

    packed = "bucket int, c0 binary, c1 binary, c2 binary"
    sketched = (docs.mapInArrow(_sketches(buckets, threshold_pct), packed)
                .repartition(buckets, "bucket").sortWithinPartitions("bucket")
                .mapInArrow(_count_sketched(buckets), packed + ", c3 binary")
                .repartition(buckets, "bucket").sortWithinPartitions("bucket"))
    rare = materialize(sketched.mapInArrow(_rarest(threshold_pct), "token long, set_id long"), "rare-shingles")
    least = rare.groupBy("token").agg(F.min("set_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    edges = rare.join(least, "token").select(F.col("set_id").alias("a"), F.col("least").alias("b"))
    families = materialize(components(edges).withColumnsRenamed({"node": "set_id", "component": "family"}), "families")

    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    chosen = (families.join(blocks, "family").join(classes, "set_id")
              .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")))
    dealt = (docs.join(chosen.withColumnRenamed("first_id", "doc_id"), "doc_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     (F.col("block") > F.col("other")).cast("int").alias("side"), "set_id", "text"))
    links = (dealt.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "side")
             .mapInArrow(_link_blocks(threshold_pct), "a long, b long"))
    joined = components(links).withColumnRenamed("node", "set_id")
    lowest = joined.join(classes, "set_id").groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = classes.join(joined.join(lowest, "component").select("set_id", "component_id"), "set_id", "left").select(
        "set_id", F.coalesce("component_id", "first_id").alias("component_id"))
    return (sizes.join(labels, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
