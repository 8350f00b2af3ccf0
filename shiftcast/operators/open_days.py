"""Open-day variant of the history features.

A location is open on a day when the landed panel has its tips or its sales.
That must be decided before imputation, which turns a day with neither amount
into zeros. The variant computes the rolling means and counts over open days
only (a closed day does not dilute the history), carries the means forward onto
closed days, takes the city's same-day mean over open days only, and adds how
many days of the location's week were open.

Everything stays partitioned by location: open and closed rows are split and
re-stacked instead of joined back, and the one forward fill runs on the same
location partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions import week_start
from shiftcast.operators import rolling

ID, DATE, Y = "location_id", "date", "daily_tips"
MEANS = ("ma_7", "ma_28", "ma_dow_4", "ewma_03")
COUNTS = ("n_obs_7", "n_obs_28")


def mark_open_days(panel: DataFrame) -> DataFrame:
    """``is_open``: tips or sales present on the raw (not yet imputed) row."""
    return panel.withColumn("is_open", F.col("daily_tips").isNotNull() | F.col("daily_sales").isNotNull())


def weekly_open_days(df: DataFrame) -> DataFrame:
    """``days_open_this_week`` and ``pct_open_week`` over the location's panel days of that week before the row.

    Later days are not known when a day is forecast. The share is null on the first day of a week.
    """
    w = Window.partitionBy(ID, week_start(DATE)).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    opened = F.coalesce(F.sum(F.col("is_open").cast("int")).over(w), F.lit(0))
    return df.withColumns({"days_open_this_week": opened,
                           "pct_open_week": F.try_divide(opened, F.count(F.lit(1)).over(w))})


def open_day_rolling(df: DataFrame, y: str = Y) -> DataFrame:
    """Same-weekday, trailing and EWMA features over open days only.

    Closed days take the means of the last open day before them; their counts
    stay null.
    """
    df = df.repartition(ID)
    opened = df.filter(F.col("is_open"))
    opened = rolling.ewma(rolling.weekday_mean(rolling.trailing_stats(opened, y=y), y=y), y=y)
    closed = df.filter(~F.col("is_open")).withColumns(
        {c: F.lit(None).cast("double") for c in MEANS} | {c: F.lit(None).cast("bigint") for c in COUNTS})
    stacked = opened.unionByName(closed)
    carry = Window.partitionBy(ID).orderBy(DATE).rowsBetween(Window.unboundedPreceding, 0)
    return stacked.withColumns(
        {c: F.when(F.col("is_open"), F.col(c)).otherwise(F.last(c, ignorenulls=True).over(carry)) for c in MEANS})


def open_day_fallback(df: DataFrame, y: str = Y, min_obs: int = 7) -> DataFrame:
    """``ma_7_fallback`` and ``baseline`` with the city mean over open days; the global mean uses all rows."""
    masked = df.withColumn("__open_y", F.when(F.col("is_open"), F.col(y)))
    masked = rolling.city_prev_mean(masked, y="__open_y").drop("__open_y")
    masked = rolling.global_prev_mean(masked, y=y)
    m = F.when(F.col("n_obs_7") < min_obs, F.col("city_ma_7")).otherwise(F.col("ma_7"))
    masked = masked.withColumn("ma_7_fallback", F.coalesce(m, F.col("global_mean")))
    return masked.withColumn("baseline", F.coalesce(F.col("ma_dow_4"), F.col("ma_7_fallback")))


def open_day_features(marked_imputed: DataFrame) -> DataFrame:
    """All open-day features of a panel marked with ``is_open`` before imputation."""
    return open_day_fallback(weekly_open_days(open_day_rolling(marked_imputed)))
