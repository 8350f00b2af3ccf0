"""Count the tokens of every document in flat token files that have no index.

A file is ids end to end, with a separator id after each document. Blocks of it are searched in parallel; documents
that cross blocks are put together by a prefix scan over one small row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.llm.warc import open_store
from shiftcast.session import ship_package

BLOCK_BYTES = 1 << 22
TASK_BLOCKS = 16


def _read_ranges(block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()):
                store, path = _open(file)
                with store.open_input_file(path) as stream:
                    stream.seek(block * block_bytes)
                    data = stream.read(block_bytes)
                yield pa.record_batch([pa.array([file]), pa.array([block], pa.int64()), pa.array([data], pa.binary())], ["file", "block", "data"])
    return run


def _open(file: str) -> tuple[pafs.FileSystem, str]:
    return open_store(quote(file, safe=":/@"))


def _has_ranges(file: str) -> bool:
    """Whether tasks can open the file's store themselves. Some stores only Spark's own readers can open."""
    try:
        store, path = _open(file)
        return store.get_file_info(path).is_file
    except (pa.ArrowException, OSError):
        return False


def read_blocks(spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut the files of a folder into blocks: ``file``, ``block`` and ``data``.

    Tasks read byte ranges, so files can have any size and many tasks share a large one. In a store that only Spark's
    readers can open, each file is read whole and must be under 2 GB; larger ones raise an error. ``block_bytes`` is a
    multiple of an id's width.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    last = F.floor((F.col("length") - 1) / block_bytes)
    block = F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block")
    any_file, blocks = files.agg(F.min("path"), F.sum(last + 1)).first()
    if any_file and not _has_ranges(any_file):
        return files.select(F.col("path").alias("file"), "content", block).select(
            "file", "block", F.expr(f"substring(content, cast(block * {block_bytes} + 1 as int), {block_bytes})").alias("data"))
    ship_package(spark)
    tasks = max(ceil((blocks or 0) / TASK_BLOCKS), spark.sparkContext.defaultParallelism)
    return files.select(F.col("path").alias("file"), block).repartition(tasks).mapInArrow(
        _read_ranges(block_bytes), "file string, block long, data binary")


def _search(separator: int, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(d or b"", dtype) for d in batch.column("data").to_pylist()]
            ends = [np.flatnonzero(i == separator) for i in ids]
            yield pa.record_batch([batch.column("file"), batch.column("block"), pa.array([len(i) for i in ids], pa.int64()),
                                   pa.array(ends, pa.list_(pa.int64()))], ["file", "block", "n", "ends"])
    return run


def count_tokens(blocks: DataFrame, separator: int, dtype: str = "<u4") -> DataFrame:
    """Find every document in ``blocks`` (``file``, ``block``, ``data``), whose blocks hold whole ids.

    Returns ``file``, ``block`` (where the document ends), ``place`` (from 0, among those that end there), ``start``
    (ids before it in the file) and ``n_tokens``, without its separator. Ids after a file's last separator form no
    document. Null and empty blocks hold no ids.
    """
    ship_package(blocks.sparkSession)
    found = blocks.select("file", F.col("block").cast("long").alias("block"), "data").mapInArrow(
        _search(separator, dtype), "file string, block long, n long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    last_end = F.when(F.size("ends") > 0, F.col("base") + F.element_at("ends", -1) + 1)
    placed = placed.withColumn("_last", last_end)
    placed = placed.withColumn("open_since", F.coalesce(F.last("_last", ignorenulls=True).over(earlier), F.lit(0)))
    starts = F.concat(F.array("open_since"), F.transform("ends", lambda e: e + F.col("base") + 1))
    documents = placed.withColumn("starts", starts).select("file", "block", "base", "starts", F.posexplode("ends").alias("place", "end"))
    start = F.element_at("starts", F.col("place") + 1)
    return documents.select("file", "block", "place", start.alias("start"), (F.col("base") + F.col("end") - start).alias("n_tokens"))
