"""Exact nearest neighbours by cosine as a block matrix join.

Queries and candidates meet in tiles. In a tile, int8 products bound every cosine from both sides; only candidates
whose upper bound reaches the k-th best lower bound are computed again in double precision, and heaps merge them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.session import materialize, ship_package

NEIGHBOURS = 5
QUERY_BLOCK = 1_024
CANDIDATE_BLOCK = 8_192
_EXACT_DIMS = 1_024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit rows as int8 and a scale, with the length of what rounding lost."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    q = np.rint(unit / scale).astype(np.int8)
    return q, scale[:, 0], np.linalg.norm(unit - q * scale, axis=1)


def tile_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer products of int8 rows; single precision is exact for up to 1,024 dimensions at a time."""
    out = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], _EXACT_DIMS):
        out += a[:, k:k + _EXACT_DIMS].astype(np.float32) @ b[:, k:k + _EXACT_DIMS].astype(np.float32).T
    return out


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int = NEIGHBOURS) -> Iterator[tuple[int, int, float]]:
    """The ``k`` nearest candidates of each query, nearest first, ties to the smaller id; never the query itself."""
    norms, query_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    q, q_scale, q_lost = quantise(queries / query_norms[:, None])
    v, v_scale, v_lost = quantise(vectors / norms[:, None])
    near = tile_products(q, v) * q_scale[:, None] * v_scale
    # |x.y - x'.y'| <= |x - x'| |y'| + |x| |y - y'|, and |y'| <= 1 + |y - y'|; the last term covers rounding.
    off = q_lost[:, None] * (1 + v_lost) + v_lost + 1e-9
    near[query_ids[:, None] == ids] = -np.inf
    for i, query in enumerate(query_ids.tolist()):
        low = near[i] - off[i]
        least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
        open_ids = np.flatnonzero((near[i] + off[i] >= least) & (ids != query))
        cosine = (vectors[open_ids] * queries[i]).sum(axis=1) / (norms[open_ids] * query_norms[i])
        for score, vec in heapq.nsmallest(k, zip((-cosine).tolist(), ids[open_ids].tolist())):
            yield query, vec, -score


def _join_tiles(k: int):
    """Rows come sorted by tile."""
    def solve(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        t = pa.Table.from_batches(parts)
        ids, is_query = t["vec_id"].to_numpy(), t["is_query"].to_numpy()
        flat = t["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        vectors = flat.reshape(len(ids), -1)
        found = list(nearest_in_tile(ids[is_query], vectors[is_query], ids[~is_query], vectors[~is_query], k)
                     ) if is_query.any() and not is_query.all() else []
        return pa.record_batch([pa.array([f[i] for f in found], kind) for i, kind in
                                enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, parts = None, []
        for batch in batches:
            tiles = batch.column("tile").to_numpy()
            cuts = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(tiles)]
            for lo, hi in zip(cuts, cuts[1:]):
                if hi > lo:
                    if tiles[lo] != tile and parts:
                        yield solve(parts)
                        parts = []
                    tile = tiles[lo]
                    parts.append(batch.slice(lo, hi - lo))
        if parts:
            yield solve(parts)
    return run


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS) -> DataFrame:
    """Find the ``k`` rows with the largest cosine to each query row, among all rows but itself.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on them. Vectors that are null, empty,
    zero or hold null or non-finite components take no part, and only vectors of one length are compared. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = materialize(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.expr(is_query).alias("asks"))
                        .where(finite & F.exists("embedding", lambda x: x != 0)), "vectors")
    n, asking = sound.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(1, ceil(n / CANDIDATE_BLOCK)), max(1, ceil(asking / QUERY_BLOCK))
    block = lambda of: F.pmod(F.xxhash64("vec_id"), F.lit(of))
    every = lambda of: F.explode(F.sequence(F.lit(0), F.lit(of - 1)))
    tiles = (sound.select("vec_id", "embedding", F.lit(False).alias("is_query"), block(blocks).alias("c"), every(query_blocks).alias("q"))
             .unionByName(sound.where("asks").select("vec_id", "embedding", F.lit(True).alias("is_query"),
                                                     every(blocks).alias("c"), block(query_blocks).alias("q")))
             .withColumn("tile", F.xxhash64("c", "q", F.size("embedding"))))
    found = (tiles.select("tile", "is_query", "vec_id", "embedding").repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(_join_tiles(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
