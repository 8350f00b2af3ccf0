"""Whiten embeddings: project them on their main axes, each scaled to unit variance.

MLlib's distributed block matrices hold the centred vectors. Only matrices of one row per dimension reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcast.llm.running import numbered

COMPONENTS = 4
LEVELS = 256
_BLOCK_VALUES = 1 << 19
_BLOCKS_AT_ONCE = 8
_NO_VARIANCE = 1e-12


@dataclass
class Axes:
    """Main axes as columns, each over the root of its variance, and the share of all variance that each explains."""

    scaled: np.ndarray
    explained: np.ndarray


def centred_blocks(rows: DataFrame, n: int, sums: list[int]) -> BlockMatrix:
    """The vectors ``x`` of ``rows``, numbered from 0 by ``row``, less the mean ``sums / n``, as a block matrix."""
    mean = F.array(*(F.lit(s / n) for s in sums))
    centred = rows.select(F.col("row").alias("index"), array_to_vector(
        F.zip_with("x", mean, lambda x, m: x.cast("double") - m)).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), numCols=len(sums)).toBlockMatrix(
        max(1, _BLOCK_VALUES // len(sums)), len(sums)).persist(StorageLevel.DISK_ONLY)


def covariance(centred: BlockMatrix, n: int) -> np.ndarray:
    """The product of a centred matrix's transpose with it, over ``n``.

    The row blocks are multiplied in groups and the products added up. Python's ``multiply`` can't pass the number of
    groups on, and would send all blocks to one task.
    """
    groups = max(1, ceil(centred.numRowBlocks / _BLOCKS_AT_ONCE))
    product = centred.transpose()._java_matrix_wrapper.call("multiply", centred._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray() / n


def project(centred: BlockMatrix, onto: np.ndarray) -> BlockMatrix:
    """Multiply every row by the matrix ``onto``. Its partitions set those of the product."""
    small = DenseMatrix(*onto.shape, onto.ravel(order="F"))
    sc = centred.blocks.context
    blocks = sc.parallelize([((0, 0), small)], max(1, ceil(centred.numRowBlocks / _BLOCKS_AT_ONCE)))
    return centred.multiply(BlockMatrix(blocks, *onto.shape))


def main_axes(variation: np.ndarray, components: int) -> Axes:
    """Unit eigenvectors by falling eigenvalue. Axes without variance are zero."""
    values, vectors = np.linalg.eigh(variation)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = np.trace(variation)
    varies = values > _NO_VARIANCE * total
    return Axes(np.where(varies, vectors / np.sqrt(np.where(varies, values, 1)), 0), np.where(varies, values / (total or 1), 0))


def deviation(x: Column, n: int, sums: list[int]) -> Column:
    """The sum of (n * x - sums) ** 2 over the dimensions as a whole number; null beyond 38 digits."""
    off = F.zip_with(x, F.array(*(F.lit(str(s)).cast("decimal(38,0)") for s in sums)),
                     lambda v, s: F.try_subtract(v.cast("decimal(19,0)") * F.lit(n).cast("decimal(19,0)"), s))
    return F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the main axes of all distinct ones, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows whose vector is null or holds null or non-finite entries are left
    out. Entries count as whole steps of 1/256, rounded down. Repeated vectors count once in means and covariances,
    but every row is projected. Vectors of different lengths are treated apart. Returns a row per vector and component:
    ``vec_id``, ``component`` from 1 by falling variance, ``n`` distinct vectors, ``deviation`` (squared distance from the
    mean times n squared, exact), ``whitened`` (null where the vectors don't vary), ``explained`` (the component's share
    of the variance) and ``identity_error`` (how far the covariances of the projections are from 0 and 1 at most).
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * LEVELS))
    rows = numbered(vectors.where("embedding is not null").where(finite).select("vec_id", steps.alias("x")), "vectors")
    lengths = sorted(r[0] for r in rows.select(F.size("x")).distinct().collect())
    parts = [_whiten_length(rows.where(F.size("x") == d), components) for d in lengths if d]
    empty = vectors.sparkSession.createDataFrame([], (
        f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"))
    return reduce(DataFrame.unionByName, parts) if parts else empty


def _whiten_length(rows: DataFrame, components: int) -> DataFrame:
    """Whiten vectors of one length."""
    distinct = numbered(rows.select("x").distinct(), "distinct-vectors")
    totals = distinct.select(F.posexplode("x").alias("d", "v")).groupBy("d").agg(
        F.count("*"), F.sum(F.col("v").cast("decimal(38,0)"))).orderBy("d").collect()
    n, sums = totals[0][1], [int(t[2]) for t in totals]
    fitted = centred_blocks(distinct, n, sums)
    axes = main_axes(covariance(fitted, n), components)
    varies = np.flatnonzero(axes.explained)
    error = np.abs(covariance(project(fitted, axes.scaled), n)[np.ix_(varies, varies)] - np.eye(len(varies))).max(initial=0)

    per_block = max(1, _BLOCK_VALUES // len(sums))
    projected = project(centred_blocks(rows, n, sums), axes.scaled).blocks.flatMap(
        lambda b: ((b[0][0] * per_block + i, row) for i, row in enumerate(b[1].toArray().tolist())))
    projected = rows.sparkSession.createDataFrame(projected, "row long, values array<double>")
    explained = F.array(*(F.lit(float(e)) for e in axes.explained))
    return (rows.select("row", "vec_id", deviation(F.col("x"), n, sums).alias("deviation")).join(projected, "row")
            .select("vec_id", "deviation", F.posexplode(F.arrays_zip("values", explained.alias("explained"))).alias("c", "v"))
            .select("vec_id", (F.col("c") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.when(F.col("v.explained") > 0, F.col("v.values")).alias("whitened"), "v.explained",
                    F.lit(float(error)).alias("identity_error")))
