"""Prefix sums and row numbers over tables of any size."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.session import materialize

BLOCK_ROWS = 20_000


def with_sum_before(df: DataFrame, key: str, order: str, tie: str, amount: Column, rows: int, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``key`` that come earlier.

    ``order`` is a long spread evenly over its 64 bits, such as a hash; ties go by ``tie``. Its leading bits cut
    every key into ranges of about ``BLOCK_ROWS`` rows for the ``rows`` of the table. Sums run inside the ranges
    in parallel, and the totals of the ranges before are added, so a key with most of the rows needs no single task.
    ``df`` must give the same rows each time it is read, and ``key`` must not be null.
    """
    bits = max(1, ceil(log2(max(2, rows / BLOCK_ROWS))))
    # Shifting the sign in keeps the ranges in the order of signed longs.
    df = df.withColumn("_range", F.shiftright(order, 64 - bits)).withColumn("_amount", amount)
    inside = Window.partitionBy(key, "_range").orderBy(order, tie).rowsBetween(Window.unboundedPreceding, -1)
    ranges = df.groupBy(key, "_range").agg(F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(key, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_earlier"))
    return (df.withColumn(name, F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
            .join(ranges, [key, "_range"])
            .withColumn(name, F.col(name) + F.col("_earlier")).drop("_range", "_amount", "_earlier"))


def numbered(df: DataFrame, label: str, name: str = "row") -> DataFrame:
    """Write ``df`` and number its rows from 0 without gaps, in the order in which they lie in its partitions."""
    rows = materialize(df.withColumn("_at", F.monotonically_increasing_id()), label)
    task = F.shiftright("_at", 33)  # the upper bits of a row's place are its task, the lower ones its place there
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy(task.alias("_task")).agg(F.count("*").alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (rows.withColumn("_task", task).join(F.broadcast(tasks), "_task")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_task", "_before", "_at"))
