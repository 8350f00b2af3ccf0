"""Per-location rolling features and the city / global fallbacks.

All per-location windows share ``partitionBy(location_id)``; a panel that is
already hash-partitioned by location needs no further exchange for them.
Frames count rows, not days, and exclude the current row. Cross-location
means are computed on small per-day tables and joined back, never with a
window over the whole panel.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID, DATE, Y = "location_id", "date", "daily_tips"


def _series(entity: str = ID, order: str = DATE):
    return Window.partitionBy(entity).orderBy(order)


def trailing_stats(df: DataFrame, y: str = Y, windows=(7, 28), entity: str = ID) -> DataFrame:
    """``ma_n`` and ``n_obs_n``: mean and count of non-null y over the previous n rows."""
    cols = {}
    for n in windows:
        w = _series(entity).rowsBetween(-n, -1)
        cols[f"ma_{n}"] = F.avg(y).over(w)
        cols[f"n_obs_{n}"] = F.count(y).over(w)
    return df.withColumns(cols)


def weekday_mean(df: DataFrame, y: str = Y, n: int = 4, entity: str = ID) -> DataFrame:
    """``ma_dow_4``: mean of y over the previous n rows on the same weekday (Monday 0)."""
    w = Window.partitionBy(entity, F.weekday(DATE)).orderBy(DATE).rowsBetween(-n, -1)
    return df.withColumn(f"ma_dow_{n}", F.avg(y).over(w))


def ewma_lags(alpha: float, tolerance: float = 1e-19) -> int:
    """Past values needed so that the weight of older ones stays below ``tolerance``."""
    return int(math.ceil(1 + math.log(tolerance) / math.log(1.0 - alpha))) + 1


def ewma(df: DataFrame, y: str = Y, alpha: float = 0.3, out: str = "ewma_03", entity: str = ID) -> DataFrame:
    """Lagged exponentially weighted mean: row 1 null, row 2 = y1, e_t = (1-a) e_(t-1) + a y_(t-1).

    The recursion is folded over a bounded frame of past values; terms beyond it
    weigh less than 1e-19 of the total. Null values are skipped.
    """
    k = ewma_lags(alpha)
    past = F.collect_list(y).over(_series(entity).rowsBetween(-k, -1))
    fold = F.aggregate(past, F.lit(None).cast("double"),
                       lambda acc, x: F.when(acc.isNull(), x.cast("double"))
                       .otherwise(acc * (1.0 - alpha) + x * alpha))
    return df.withColumn(out, fold)


def _group_day_means(df: DataFrame, group: list[str], y: str) -> DataFrame:
    keyed = df
    for g in group:
        keyed = keyed.filter(F.col(g).isNotNull())
    return keyed.groupBy(*group, DATE).agg(F.avg(y).alias("__m"), F.min(ID).alias("__first"))


def city_prev_mean(df: DataFrame, y: str = Y, lag: str = "row", city: str = "city_id",
                   out: str | None = None) -> DataFrame:
    """The city's same-day mean, shifted one row (``lag='row'``) or one city date (``lag='day'``).

    Row mode reproduces the ordered shift over (date, location_id): the first
    row of a date gets the previous date's mean, later rows their own date's.
    """
    out = out or ("city_ma_7" if lag == "row" else "city_ma_7_day")
    daily = _group_day_means(df, [city], y)
    daily = daily.withColumn("__prev", F.lag("__m").over(Window.partitionBy(city).orderBy(DATE)))
    value = F.col("__prev") if lag == "day" else \
        F.when(F.col(ID) == F.col("__first"), F.col("__prev")).otherwise(F.col("__m"))
    return df.join(daily, [city, DATE], "left").withColumn(out, value).drop("__m", "__first", "__prev")


def global_prev_mean(df: DataFrame, y: str = Y, lag: str = "row", out: str = "global_mean") -> DataFrame:
    """The all-location same-day mean shifted one row in (date, location_id) order.

    The per-date table has one row per calendar day, so its window is tiny.
    """
    daily = _group_day_means(df, [], y)
    daily = daily.withColumn("__prev", F.lag("__m").over(Window.orderBy(DATE)))
    value = F.col("__prev") if lag == "day" else \
        F.when(F.col(ID) == F.col("__first"), F.col("__prev")).otherwise(F.col("__m"))
    return df.join(F.broadcast(daily), DATE, "left").withColumn(out, value).drop("__m", "__first", "__prev")


def fallback_baseline(df: DataFrame, min_obs: int = 7, lag: str = "row") -> DataFrame:
    """``ma_7_fallback`` (location mean, else city mean when history is short, else global mean)
    and ``baseline`` (same-weekday mean, else ``ma_7_fallback``)."""
    need = [c for c in ("ma_7", "n_obs_7") if c not in df.columns]
    if need:
        df = trailing_stats(df)
    if "ma_dow_4" not in df.columns:
        df = weekday_mean(df)
    city_col = "city_ma_7" if lag == "row" else "city_ma_7_day"
    if city_col not in df.columns:
        df = city_prev_mean(df, lag=lag)
    if "global_mean" not in df.columns:
        df = global_prev_mean(df, lag=lag)
    m = F.when(F.col("n_obs_7") < min_obs, F.col(city_col)).otherwise(F.col("ma_7"))
    df = df.withColumn("ma_7_fallback", F.coalesce(m, F.col("global_mean")))
    return df.withColumn("baseline", F.coalesce(F.col("ma_dow_4"), F.col("ma_7_fallback")))
