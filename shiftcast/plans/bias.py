"""Where the trailing-mean forecast errs: by week and location, and by how many days a week is open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions import week_start
from shiftcast.operators import impute, open_days, rolling
from shiftcast.plans import landed
from shiftcast.session import materialize


def forecast_errors(panel: DataFrame) -> DataFrame:
    """Forecast minus actual tips (``error``) per location and date, with its week and whether it was open."""
    imputed = materialize(impute.impute_sales_tips(open_days.mark_open_days(panel)), "imputed-panel")
    rows = imputed.select("location_id", "city_id", "date", "daily_tips", "is_open").repartition("location_id")
    return rolling.fallback_baseline(rows).select(
        "location_id", "date", "daily_tips", "is_open", week_start("date").alias("week"),
        (F.coalesce("ma_7_fallback", F.lit(0.0)) - F.col("daily_tips")).alias("error"))


def location_bias(errors: DataFrame) -> DataFrame:
    """Weekly bias per location, and the slope of its daily mean over the weeks; null with a single week."""
    weeks = errors.groupBy("location_id", "week").agg(
        F.count("*").alias("n_days"), F.sum("error").alias("bias_weekly"), F.avg("error").alias("bias_avg_per_day"))
    slope = F.regr_slope("bias_avg_per_day", F.unix_date("week") / 7)
    trend = weeks.groupBy("location_id").agg(F.when(F.count("*") > 1, slope).alias("bias_trend"))
    return weeks.join(trend, "location_id").select(
        "location_id", "week", "n_days", (F.col("n_days") < 5).alias("is_partial_week"), "bias_weekly", "bias_avg_per_day",
        "bias_trend")


def error_by_open_days(errors: DataFrame) -> DataFrame:
    """Errors of location-weeks grouped by their number of open days."""
    opened = lambda value: F.sum(F.when(F.col("is_open"), value))
    weeks = errors.groupBy("location_id", "week").agg(
        F.count_if("is_open").cast("int").alias("days_open"), F.count("*").alias("days"), F.sum(F.abs("error")).alias("all"),
        opened(F.abs("error")).alias("off"), opened(F.col("error")).alias("bias"), opened(F.col("daily_tips")).alias("tips"))
    n_open = F.sum("days_open")
    mean = lambda c: F.try_divide(F.sum(c), n_open)
    return weeks.groupBy("days_open").agg(
        F.count("*").alias("n_weeks"), F.sum("days").alias("n_days"), (F.sum("all") / F.sum("days")).alias("mae_all_days"),
        mean("off").alias("mae_open_days"), mean("bias").alias("bias_open_days"), mean("tips").alias("mean_tips_open_days"),
        (mean("off") / (mean("tips") + 1e-8)).alias("rel_mae_open_days"))


def weekly_location_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each location's forecast runs too high or too low, week by week, and whether that grows."""
    return location_bias(forecast_errors(landed.panel(spark, tables_dir)))


def open_day_error_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether weeks with few open days are forecast worse."""
    return error_by_open_days(forecast_errors(landed.panel(spark, tables_dir)))
