"""Shuffle arrays of numbers as a few binary rows per task and bucket instead of a row per number."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def by_bucket_packed(bucket: np.ndarray, buckets: int, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with the values of each column as bytes; a column may hold bytes objects itself."""
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1).astype(bucket.dtype))
    full = np.flatnonzero(np.diff(cuts))
    names = ["bucket", *(f"c{i}" for i in range(len(columns)))]
    arrays = [pa.array(full.astype(np.int32))]
    for c in columns:
        c = c[order]
        join = b"".join if c.dtype == object else np.ndarray.tobytes
        arrays.append(pa.array([join(c[cuts[b]:cuts[b + 1]]) for b in full.tolist()], pa.binary()))
    return pa.record_batch(arrays, names)


def unpacked(batches: Iterator[pa.RecordBatch], *types) -> Iterator[list[np.ndarray]]:
    """Join the packed rows of each bucket; the batches are sorted by bucket."""
    bucket, parts = None, []
    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns))):
            if row[0] != bucket and parts:
                yield [np.frombuffer(b"".join(p), t) for p, t in zip(zip(*parts), types)]
                parts = []
            bucket = row[0]
            parts.append(row[1:])
    if parts:
        yield [np.frombuffer(b"".join(p), t) for p, t in zip(zip(*parts), types)]
