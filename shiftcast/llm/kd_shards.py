"""Deal documents into shards of equal bytes with a k-d tree over their metadata.

Each split halves a node's share of the shards at the weighted median of the widest dimension. Medians come from
histograms that Spark sums, so the tree costs a few thousand counts on the Spark driver at any table size.

The tree's points are texts, not documents: all copies of a text are one point with their total weight, so they share a
shard. Only a group of copies that would upset the balance is cut into several points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcast.llm.running import with_sum_before
from shiftcast.session import materialize

SHARDS = 24
ROW_BYTES = 8
_BINS = 2048
_CLOSE = 0.0005
_LOW_BITS = 43
#: Copies stay together up to this part of a shard, or up to the size of the largest document, which can't be cut either.
GROUP_SHARE = 1 / 32
#: Points with more than one in so many documents are joined by broadcast; there are at most as many.
_COMMON = 10_000
_POINT = ["name", "text_crc32", "text_size", "piece"]
DIMENSIONS = ("by_length", "by_source", "by_language")


def _dimension(value: Column) -> Column:
    """A 20-bit value, then bits of the text's hash and of the piece, so that no key is heavy."""
    low = F.shiftleft(F.pmod("text_crc32", F.lit(1 << 22)), 21) + F.pmod(F.xxhash64("name", "piece"), F.lit(1 << 21))
    return F.shiftleft(value.cast("long"), _LOW_BITS) + low


def measured(docs: DataFrame) -> DataFrame:
    """One narrow row per document: its size, and what names its text."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    size = (F.octet_length(text) + ROW_BYTES).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", size.alias("text_size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("name"))


def with_pieces(rows: DataFrame, largest_group: float) -> DataFrame:
    """Add ``piece``: 0, or one of several numbers where the copies of a text have more than ``largest_group`` bytes.

    There are few such groups, at most the bytes of all documents divided by ``largest_group``.
    """
    text = _POINT[:-1]
    heavy = rows.groupBy(text).agg(F.sum("text_size").alias("bytes")).where(F.col("bytes") > largest_group)
    heavy = heavy.select(*text, F.ceil(F.col("bytes") / largest_group).alias("pieces"))
    piece = F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1)))
    return rows.join(F.broadcast(heavy), text, "left").withColumn("piece", piece).drop("pieces")


def points(rows: DataFrame) -> DataFrame:
    """One row per text, or piece of a heavy group: its weight and its place in each dimension."""
    hashed = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 20))
    texts = rows.groupBy(_POINT).agg(F.sum("text_size").alias("size"), F.count("*").alias("copies"), F.min("source").alias("source"),
                                     F.min("lang").alias("lang"))
    length = F.least(F.log2(F.col("text_size")) * (1 << 14), F.lit((1 << 20) - 1))
    return texts.select(*_POINT, "size", "copies", _dimension(length).alias("by_length"),
                        _dimension(hashed("source")).alias("by_source"), _dimension(hashed("lang")).alias("by_language"))


def split_tree(rows: DataFrame, shards: int) -> DataFrame:
    """Grow the tree over ``rows``, one level of splits at a time, and add each row's ``shard``."""
    rows = rows.withColumn("node", F.lit(0))
    leaves = {0: (0, shards)}  # node: its first shard and how many it gets
    while any(n > 1 for _, n in leaves.values()):
        open_nodes = [k for k, (_, n) in leaves.items() if n > 1]
        at = rows.where(F.col("node").isin(open_nodes))
        stats = {r["node"]: r for r in at.groupBy("node").agg(
            F.sum("size").alias("bytes"), *(F.min(d).alias(f"{d}_lo") for d in DIMENSIONS),
            *(F.max(d).alias(f"{d}_hi") for d in DIMENSIONS)).collect()}
        cuts = {}
        for k, found in stats.items():
            widest = max(DIMENSIONS, key=lambda d: (found[f"{d}_hi"] >> _LOW_BITS) - (found[f"{d}_lo"] >> _LOW_BITS))
            n = leaves[k][1]
            cuts[k] = {"by": widest, "lo": found[f"{widest}_lo"], "hi": found[f"{widest}_hi"] + 1,
                       "want": found["bytes"] * (n // 2) / n, "near": found["bytes"] / n * _CLOSE}
        _find_medians(at, cuts)
        child = F.col("node")
        for k, cut in cuts.items():
            child = F.when(F.col("node") == k, F.when(F.col(cut["by"]) < cut["lo"], 2 * k + 1).otherwise(2 * k + 2)).otherwise(child)
        rows = materialize(rows.withColumn("node", child), "shard-tree")
        for k in open_nodes:
            first, n = leaves.pop(k)
            leaves |= {2 * k + 1: (first, n // 2), 2 * k + 2: (first + n // 2, n - n // 2)}
    shard_of = F.create_map(*(F.lit(x) for k, (first, _) in leaves.items() for x in (k, first)))
    return rows.withColumn("shard", F.element_at(shard_of, F.col("node")))


def _find_medians(at: DataFrame, cuts: dict[int, dict]) -> None:
    """Narrow each node's range around its weighted median until one bin holds next to nothing."""
    todo = [k for k, c in cuts.items() if c["hi"] - c["lo"] > 1]
    while todo:
        counted = F.lit(None).cast("int")
        for k in todo:
            c, key = cuts[k], F.col(cuts[k]["by"])
            c["step"] = -(-(c["hi"] - c["lo"]) // _BINS)
            counted = F.when((F.col("node") == k) & (key >= c["lo"]) & (key < c["hi"]),
                             F.floor((key - c["lo"]).cast("decimal(20,0)") / c["step"]).cast("int")).otherwise(counted)
        sums: dict[int, list] = {k: [] for k in todo}
        for r in at.groupBy("node", counted.alias("bin")).agg(F.sum("size").alias("bytes")).where("bin is not null").collect():
            sums[r["node"]].append((r["bin"], r["bytes"]))
        for k in list(todo):
            c = cuts[k]
            for b, size in sorted(sums[k]):
                if c["want"] < size:
                    break
                c["want"] -= size
            else:
                b, size = b + 1, 0
            c["lo"] += b * c["step"]
            if size <= c["near"] or c["step"] == 1:
                c["lo"] += c["step"] if size and 2 * c["want"] > size else 0
                todo.remove(k)
            else:
                c["hi"] = min(c["hi"], c["lo"] + c["step"])


def kd_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every document a shard from 0 to ``shards`` - 1 so that their bytes are nearly equal.

    A document counts its UTF-8 bytes and ``ROW_BYTES`` more; null texts count as empty. Equal texts share a shard unless
    they have more bytes together than ``GROUP_SHARE`` of a shard and than the largest document. Documents alike in length,
    source and language mostly share one too. ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``. Rows that repeat a
    doc_id are dealt like others, each with its own slot. Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, which counts from 0 within a shard.
    """
    rows = materialize(measured(docs), "shard-documents")
    total = rows.agg(F.count("*").alias("rows"), F.sum("text_size").alias("bytes"), F.max("text_size").alias("largest")).first()
    rows = with_pieces(rows, max((total["bytes"] or 0) / shards * GROUP_SHARE, total["largest"] or 1))
    placed = split_tree(materialize(points(rows), "shard-points"), shards).select(*_POINT, "copies", "shard")
    common = F.col("copies") * _COMMON > total["rows"]
    known = F.broadcast(placed.where(common).drop("copies"))
    dealt = rows.join(known, _POINT).unionByName(
        rows.join(known.drop("shard"), _POINT, "left_anti").join(placed.where(~common).drop("copies"), _POINT))
    dealt = materialize(dealt.select("doc_id", F.col("text_size").alias("size"), "text_crc32", "shard",
                                     F.xxhash64("doc_id").alias("place")), "dealt-documents")
    return with_sum_before(dealt, "shard", "place", "doc_id", F.lit(1), total["rows"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
