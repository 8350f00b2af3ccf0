"""Order-dependent building blocks that stay distributed.

Several steps of the workload depend on row order: keep the first line of a
key, carry the last known value forward, number values in sort order, take an
exact median. Each helper here expresses one of them with an explicit total
order and without funnelling a whole table through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.session import materialize

_RN = "__rn"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row of each key in the given order.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so repeats are dropped map-side. Without an order any copy is
    kept, which is only correct when repeats are identical.
    """
    if not order:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def _range_blocks(df: DataFrame, order_col: str, n_blocks: int) -> Column:
    """Block number of each row: contiguous ranges of ``order_col`` of about equal size."""
    probs = [i / n_blocks for i in range(1, n_blocks)]
    row = df.agg(F.percentile_approx(order_col, probs, 10000).alias("b")).first()
    bounds = sorted(set(row["b"] or [])) if row else []
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= F.col(order_col)))


def previous_non_null(df: DataFrame, order_col: str, value_cols: Sequence[str],
                      out_cols: Sequence[str] | None = None, partition_cols: Sequence[str] = (),
                      descending: bool = False, n_blocks: int | None = None) -> DataFrame:
    """Add, per value column, the last non-null value among strictly earlier rows.

    Rows are ordered by ``order_col`` (unique within a partition; descending
    when asked). With ``partition_cols`` this is one window per partition. With
    none, the global order is cut into range blocks: each block is filled on
    its own, block summaries (one row per block) are carried across blocks,
    and the carry is broadcast back, so no single task sees the whole table.
    """
    out_cols = list(out_cols or [f"{c}_prev" for c in value_cols])
    o = F.col(order_col).desc() if descending else F.col(order_col).asc()
    if partition_cols:
        w = Window.partitionBy(*partition_cols).orderBy(o).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({out: F.last(v, ignorenulls=True).over(w)
                               for v, out in zip(value_cols, out_cols)})
    spark = df.sparkSession
    if n_blocks is None:
        n_blocks = max(2, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    blk = "__blk"
    blocked = df.withColumn(blk, _range_blocks(df, order_col, n_blocks))
    if descending:
        blocked = blocked.withColumn(blk, -F.col(blk))
    w_in = Window.partitionBy(blk).orderBy(o).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumns({f"__loc_{i}": F.last(v, ignorenulls=True).over(w_in)
                                 for i, v in enumerate(value_cols)})
    sign = -1 if descending else 1
    summary = blocked.groupBy(blk).agg(*[
        F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.col(order_col) * sign)).alias(f"__sum_{i}")
        for i, v in enumerate(value_cols)])
    w_blk = Window.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(blk, *[F.last(f"__sum_{i}", ignorenulls=True).over(w_blk).alias(f"__car_{i}")
                                  for i in range(len(value_cols))])
    joined = local.join(F.broadcast(carry), blk, "left")
    return joined.withColumns({out: F.coalesce(F.col(f"__loc_{i}"), F.col(f"__car_{i}"))
                               for i, out in enumerate(out_cols)}) \
        .drop(blk, *[f"__loc_{i}" for i in range(len(value_cols))],
              *[f"__car_{i}" for i in range(len(value_cols))])


def sequential_codes(df: DataFrame, order: Sequence[str | Column], code_col: str = "code") -> DataFrame:
    """Number rows 0, 1, 2, ... in the given total order.

    Rows are sorted by range and numbered within their task; the sizes of the
    tasks before are added. The sorted rows are written once, since a second
    sort could cut the ranges elsewhere.
    """
    placed = materialize(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "codes")
    # The place holds the task above its lowest 33 bits, and below them the row within it.
    placed = placed.withColumns({"_task": F.shiftright("_place", 33), "_row": F.col("_place").bitwiseAND((1 << 33) - 1)})
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_task").count().select("_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return (placed.join(F.broadcast(before), "_task")
            .withColumn(code_col, F.col("_row") + F.col("_before")).drop("_place", "_task", "_row", "_before"))


def global_exact_median(df: DataFrame, value_col: str, accuracy: int = 100_000) -> float | None:
    """Exact median (mean of the two middle values) of a column; None without values.

    A quantile sketch proposes values near the middle rank, and a counting pass
    tells how many rows lie below each. If none of them is the median, the
    search goes on between the two that enclose it. Every pass narrows the
    range by about ``accuracy``, so few are needed at any size, and no rows are
    sorted or collected, however many are equal.
    """
    vals = df.select(F.col(value_col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    v = F.col("v")
    inside, below, rows = vals, 0, None
    while True:
        share = 0.5 if rows is None else (middle - below + 1) / rows
        near = [min(max(share + step / accuracy, 0.0), 1.0) for step in (-2, 0, 2)]
        sketch = inside.agg(F.count("v").alias("n"), F.percentile_approx("v", near, accuracy).alias("q")).first()
        if rows is None:
            if not sketch["n"]:
                return None
            n = rows = sketch["n"]
            middle, upper = (n - 1) // 2, n // 2
        pivots = list(dict.fromkeys(sketch["q"]))
        counts = vals.agg(*[c for p in pivots for c in (F.count_if(v < p), F.count_if(v <= p), F.min(F.when(v > p, v)))]).first()
        end = below + rows
        for i, pivot in enumerate(pivots):
            less, up_to, following = counts[3 * i:3 * i + 3]
            if less <= middle < up_to:
                return pivot if upper < up_to else (pivot + following) / 2.0
            if up_to <= middle:
                inside, below = inside.filter(v > pivot), up_to
            elif less < end:
                inside, end = inside.filter(v < pivot), less
        rows = end - below


def with_running_totals(df: DataFrame, keys: Sequence[str], order: str, amounts: Sequence[str]) -> DataFrame:
    """Replace ``amounts`` by their sums over the rows of the same keys up to this one, in the order of ``order``.

    ``order`` is unique within the keys. Rows are sorted by range and summed within their task, and the totals of the
    tasks before are added, so a key with most of the rows needs no single task. The sorted rows are written once.
    """
    placed = materialize(df.orderBy(*keys, order).withColumn("_task", F.spark_partition_id()), "sorted-rows")
    inside = Window.partitionBy("_task", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_task", *keys).agg(*(F.sum(a).alias(f"_{a}") for a in amounts))
    before = totals.select("_task", *keys, *(F.coalesce(F.sum(f"_{a}").over(earlier), F.lit(0)).alias(f"_{a}") for a in amounts))
    return (placed.withColumns({a: F.sum(a).over(inside) for a in amounts}).join(before, ["_task", *keys])
            .withColumns({a: F.col(a) + F.col(f"_{a}") for a in amounts}).select(df.columns))
