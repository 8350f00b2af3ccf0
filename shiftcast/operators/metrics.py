"""Forecast scoring: daily metrics, the training objective, weekly rollups and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions import week_start

UNDERWEIGHT = 1.5
BETA = 5.0
MIN_DAYS = 5
REL_EPS = 1e-8


def asymmetric_mae(pred: str, y: str, underweight: float = UNDERWEIGHT) -> Column:
    """Mean absolute error in which forecasts that are too low count ``underweight`` times."""
    d = F.col(pred) - F.col(y)
    return F.avg(F.abs(d) * F.when(d < 0, underweight).otherwise(1.0))


def daily_metrics(df: DataFrame, y: str = "daily_tips", pred: str = "pred", by: str = "split",
                  underweight: float = UNDERWEIGHT) -> DataFrame:
    """Per group: n, MAE, RMSE, asymmetric MAE (weights over n), bias and under-prediction share."""
    d = F.col(pred) - F.col(y)
    return df.groupBy(by).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(d)).alias("MAE_daily"),
        F.sqrt(F.avg(d * d)).alias("RMSE_daily"),
        asymmetric_mae(pred, y, underweight).alias("aMAE_daily"),
        F.avg(d).alias("bias"),
        (F.lit(100.0) * F.count_if(F.col(pred) < F.col(y)) / F.count("*")).alias("underpred_pct"))


def asymmetric_loss_expr(d, beta: float = BETA, underweight: float = UNDERWEIGHT, overweight: float = 1.0):
    smooth = F.when(F.abs(d) < beta, 0.5 * d * d / beta).otherwise(F.abs(d) - beta / 2.0)
    return smooth * F.when(d < 0, underweight).otherwise(overweight)


def asymmetric_loss(df: DataFrame, y: str = "daily_tips", pred: str = "pred", by: str = "split",
                    beta: float = BETA, underweight: float = UNDERWEIGHT) -> DataFrame:
    """Per group: n and the mean asymmetric smooth-L1 loss."""
    d = F.col(pred) - F.col(y)
    return df.groupBy(by).agg(F.count("*").alias("n"),
                              F.avg(asymmetric_loss_expr(d, beta, underweight)).alias("loss"))


def weekly_rollup(df: DataFrame, y: str = "daily_tips", pred: str = "pred", by=("split",),
                  min_days: int = MIN_DAYS) -> DataFrame:
    """Per group, location and Monday week: sums, day count, per-day means and a partial flag."""
    keys = [*by, "location_id", week_start("date").alias("week")]
    out = df.groupBy(*keys).agg(
        F.sum(y).alias("true_weekly"), F.sum(pred).alias("pred_weekly"),
        F.count(y).alias("n_days"), F.avg(y).alias("true_avg_per_day"), F.avg(pred).alias("pred_avg_per_day"))
    return out.withColumn("is_partial_week", F.col("n_days") < min_days)


def weekly_metrics(weekly: DataFrame, by: str = "split") -> DataFrame:
    """Per group: total and partial weeks, and MAE over complete weeks only."""
    full = ~F.col("is_partial_week")
    return weekly.groupBy(by).agg(
        F.count("*").alias("n_total_weeks"),
        F.count_if("is_partial_week").alias("n_partial_weeks"),
        F.avg(F.when(full, F.abs(F.col("true_weekly") - F.col("pred_weekly")))).alias("MAE_weekly_sum"),
        F.avg(F.when(full, F.abs(F.col("true_avg_per_day") - F.col("pred_avg_per_day")))).alias("MAE_weekly_avg"))


def location_performance(weekly: DataFrame) -> DataFrame:
    """Per location over all given weeks: absolute and relative weekly and per-day error."""
    agg = weekly.groupBy("location_id").agg(
        F.count("*").alias("n_weeks"),
        F.avg("n_days").alias("avg_days_per_week"),
        F.avg(F.col("is_partial_week").cast("double")).alias("partial_ratio"),
        F.avg(F.abs(F.col("true_weekly") - F.col("pred_weekly"))).alias("mae_weekly"),
        F.avg("true_weekly").alias("mean_true_weekly"),
        F.avg(F.abs(F.col("true_avg_per_day") - F.col("pred_avg_per_day"))).alias("mae_avg_per_day"),
        F.avg("true_avg_per_day").alias("mean_true_avg_day"))
    return agg.withColumns({
        "rel_mae_weekly": F.col("mae_weekly") / (F.col("mean_true_weekly") + REL_EPS),
        "rel_mae_avg_day": F.col("mae_avg_per_day") / (F.col("mean_true_avg_day") + REL_EPS),
    }).select("location_id", "n_weeks", "avg_days_per_week", "partial_ratio", "mae_weekly", "mean_true_weekly",
              "rel_mae_weekly", "mae_avg_per_day", "mean_true_avg_day", "rel_mae_avg_day")


def top_k(df: DataFrame, metric: str, k: int, descending: bool, tie: str = "location_id") -> DataFrame:
    """The k rows with the smallest (or largest) metric, ties by smaller ``tie``, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each partition
    keeps k rows), so nothing but k rows per task moves.
    """
    o = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    top = df.orderBy(o, F.col(tie).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(o, F.col(tie).asc())).cast("int"))


def best_worst_locations(perf: DataFrame, k: int = 10, metric: str = "mae_avg_per_day") -> DataFrame:
    best = top_k(perf, metric, k, False).select(F.lit("best").alias("list"), "rank", "location_id", metric)
    worst = top_k(perf, metric, k, True).select(F.lit("worst").alias("list"), "rank", "location_id", metric)
    return best.unionByName(worst)


def relative_error_outliers(perf: DataFrame, k: int = 5) -> DataFrame:
    top = top_k(perf, "rel_mae_avg_day", k, True)
    return top.select("rank", "location_id", (F.lit(100.0) * F.col("rel_mae_avg_day")).alias("rel_mae_pct"))


def forecast_series(weekly_val: DataFrame, lists: DataFrame) -> DataFrame:
    """Weekly series of the listed locations, with one scatter-axis maximum for all rows.

    The axis maximum is a single scalar statistic computed once.
    """
    axis = weekly_val.agg(F.greatest(F.max("true_weekly"), F.max("pred_weekly")).alias("m")).first()["m"]
    picked = lists.select("list", "location_id", "mae_avg_per_day")
    rows = weekly_val.select("location_id", "week", "true_weekly", "pred_weekly").join(picked, "location_id")
    return rows.select("list", "location_id", "week", "true_weekly", "pred_weekly", "mae_avg_per_day",
                       F.lit(axis).cast("double").alias("axis_max"))


def residual_pairs(weekly_val: DataFrame) -> DataFrame:
    """Actual and predicted weekly values paired by (location_id, week), residual = true - pred."""
    actual = weekly_val.select("location_id", "week", "true_weekly", "true_avg_per_day")
    predicted = weekly_val.select("location_id", "week", "pred_weekly", "pred_avg_per_day")
    pairs = actual.join(predicted, ["location_id", "week"], "inner")
    return pairs.select("location_id", "week", "true_weekly", "pred_weekly",
                        (F.col("true_weekly") - F.col("pred_weekly")).alias("weekly_resid"),
                        "true_avg_per_day", "pred_avg_per_day",
                        (F.col("true_avg_per_day") - F.col("pred_avg_per_day")).alias("avg_per_day_resid"))


def residual_summary(pairs: DataFrame) -> DataFrame:
    """Per location over both residual columns pooled: n, mean, exact median, sample std, MAE."""
    pooled = pairs.select("location_id", F.explode(F.array("weekly_resid", "avg_per_day_resid")).alias("r")) \
        .filter(F.col("r").isNotNull())
    return pooled.groupBy("location_id").agg(
        F.count("r").alias("n"), F.avg("r").alias("mean_resid"), F.median("r").alias("median_resid"),
        F.stddev_samp("r").alias("std_resid"), F.avg(F.abs("r")).alias("mae_resid"))
