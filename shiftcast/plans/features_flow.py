"""Imputation, history features, the feature frame and the evaluation reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.operators import features, impute, ledger, metrics, open_days, rolling, scaling, split, weather
from shiftcast.plans import landed, ledger_flow, stations_flow
from shiftcast.session import materialize

KEY = ["location_id", "date"]


# Tip rates and imputation over the landed panel.

def tip_rate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.tip_rate_stats(impute.with_tip_rate(landed.panel(spark, tables_dir)))


def global_tip_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    n, rate = impute.global_tip_rate(impute.with_tip_rate(landed.panel(spark, tables_dir)))
    return spark.createDataFrame([(n, rate)], "n_rates bigint, global_rate double")


def impute_sales_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.imputed(spark, tables_dir).select(
        "location_id", "date", "city_id", "daily_sales", "daily_tips", "tip_rate", "imputed_sales", "imputed_tips")


def tip_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = landed.panel(spark, tables_dir)
    stats = impute.tip_rate_stats(impute.with_tip_rate(p))
    return impute.tip_rate_summary(stats, impute.impute_sales_tips(p, location_rates=stats))


# History features over imputed landed rows.

def _imputed_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.imputed(spark, tables_dir).select("location_id", "city_id", "date", "daily_tips") \
        .repartition("location_id")


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.calendar_features(landed.panel(spark, tables_dir))


def weekday_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.weekday_mean(_imputed_by_location(spark, tables_dir)).select(*KEY, "ma_dow_4")


def trailing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.trailing_stats(_imputed_by_location(spark, tables_dir)).select(
        *KEY, "ma_7", "n_obs_7", "ma_28", "n_obs_28")


def tip_ewma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.ewma(_imputed_by_location(spark, tables_dir)).select(*KEY, "ewma_03")


def city_prev_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.city_prev_mean(_imputed_by_location(spark, tables_dir)).select(*KEY, "city_id", "city_ma_7")


def city_prev_day_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.city_prev_mean(_imputed_by_location(spark, tables_dir), lag="day").select(
        *KEY, "city_id", "city_ma_7_day")


def global_prev_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.global_prev_mean(_imputed_by_location(spark, tables_dir)).select(*KEY, "global_mean")


def fallback_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.fallback_baseline(_imputed_by_location(spark, tables_dir)).select(*KEY, "ma_7_fallback", "baseline")


# The feature frame and what is computed from it.

def enrich_panel_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.enriched(spark, tables_dir).select(
        "date", "location_id", "city_id", "location_city", "daily_sales", "daily_tips", *weather.MEASURES,
        "temperature", "rain_flag", "storm_flag")


OPEN_DAY_COLUMNS = ("is_open", "days_open_this_week", "pct_open_week", "ma_7", "ma_28", "n_obs_7", "n_obs_28",
                    "ma_dow_4", "ewma_03", "city_ma_7", "global_mean", "ma_7_fallback", "baseline")


def open_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History features over open days only, with the open-day flag and weekly open-day counts."""
    marked = open_days.mark_open_days(landed.enriched_table(spark, tables_dir))
    imputed = materialize(impute.impute_sales_tips(marked), "open-day-panel")
    return open_days.open_day_features(imputed).select(*KEY, "city_id", "daily_tips", *OPEN_DAY_COLUMNS)


def build_feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_frame(landed.enriched_imputed(spark, tables_dir))


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_profile(build_feature_frame(spark, tables_dir))


def split_panel_random(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return split.split_random(build_feature_frame(spark, tables_dir), seed=seed).select(*KEY, "split")


def split_panel_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.split_by_time(build_feature_frame(spark, tables_dir)).select(*KEY, "split")


def _time_split_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.split_by_time(build_feature_frame(spark, tables_dir))


def fit_feature_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaling.fit_scaler(_time_split_frame(spark, tables_dir).filter(F.col("split") == "train"))


def scale_feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = _time_split_frame(spark, tables_dir)
    values = scaling.scaler_values(scaling.fit_scaler(frame.filter(F.col("split") == "train")))
    return scaling.scale_frame(frame, values)


def build_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaling.build_targets(build_feature_frame(spark, tables_dir))


def base_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature-frame rows with their time split and the zero-correction forecast ``pred = base``."""
    frame = _time_split_frame(spark, tables_dir)
    return frame.withColumn("pred", F.coalesce(F.col("ma_7_fallback"), F.lit(0.0)))


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_metrics(base_forecast(spark, tables_dir))


def asymmetric_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.asymmetric_loss(base_forecast(spark, tables_dir))


def weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.weekly_rollup(base_forecast(spark, tables_dir))


def weekly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.weekly_metrics(weekly_rollup(spark, tables_dir))


def _val_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_rollup(spark, tables_dir).filter(F.col("split") == "val")


def location_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.location_performance(_val_weeks(spark, tables_dir))


def best_worst_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.best_worst_locations(location_performance(spark, tables_dir))


def relative_error_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.relative_error_outliers(location_performance(spark, tables_dir))


def forecast_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    weeks = _val_weeks(spark, tables_dir)
    lists = metrics.best_worst_locations(metrics.location_performance(weeks))
    return metrics.forecast_series(weeks, lists)


def residual_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.residual_pairs(_val_weeks(spark, tables_dir))


def residual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.residual_summary(residual_pairs(spark, tables_dir))


def rain_tip_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: days and mean imputed tips on dry, rain and storm days, and the rain ratio."""
    rows = landed.enriched_imputed(spark, tables_dir).filter(F.col("city_id").isNotNull())
    dry = F.col("rain_flag") == 0
    rain = (F.col("rain_flag") == 1) & (F.col("storm_flag") == 0)
    storm = F.col("storm_flag") == 1
    out = rows.groupBy("city_id").agg(
        F.count_if(dry).alias("n_dry"), F.count_if(rain).alias("n_rain"), F.count_if(storm).alias("n_storm"),
        F.avg(F.when(dry, F.col("daily_tips"))).alias("mean_tips_dry"),
        F.avg(F.when(rain, F.col("daily_tips"))).alias("mean_tips_rain"),
        F.avg(F.when(storm, F.col("daily_tips"))).alias("mean_tips_storm"))
    ratio = F.when(F.col("mean_tips_dry") != 0, F.col("mean_tips_rain") / F.col("mean_tips_dry"))
    return out.withColumn("rain_ratio", ratio)


# Flows starting from the raw ledgers.

def trailing_mean_backtest(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k locations whose trailing-mean tip forecast misses most per day, week by week."""
    panel = ledger_flow.ledger_panel_doubles(spark, tables_dir)
    # Joins and windows sort each task's rows, so over larger panels the rows are dealt among more tasks.
    tasks = ledger.tasks_for(panel)
    _, global_rate = impute.global_tip_rate(impute.with_tip_rate(panel))
    imputed = impute.impute_sales_tips(ledger.dealt(panel, tasks, "location_id"), global_rate=global_rate)
    history = rolling.weekday_mean(rolling.trailing_stats(imputed.select("location_id", "city_id", "date", "daily_tips")))
    feats = rolling.fallback_baseline(ledger.dealt(history, tasks, "city_id", "date"))
    pred = feats.withColumn("pred", F.coalesce(F.col("ma_7_fallback"), F.lit(0.0)))
    perf = metrics.location_performance(metrics.weekly_rollup(pred, by=()))
    top = metrics.top_k(perf, "mae_avg_per_day", k, True)
    return top.select("rank", "location_id", "n_weeks", "mae_avg_per_day", "rel_mae_avg_day")


def ledger_panel_with_station_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger panel joined to station-derived city weather, gap-filled and flagged."""
    panel = ledger_flow.ledger_panel_doubles(spark, tables_dir)
    city_w = materialize(stations_flow.build_city_weather(spark, tables_dir), "station-city-weather")
    joined = weather.attach_weather(panel.select("date", "location_id", "city_id", "daily_sales", "daily_tips"),
                                    city_w)
    filled = weather.weather_flags(weather.fill_weather_panel_scope(joined))
    return filled.select("date", "location_id", "city_id", "daily_sales", "daily_tips", *weather.MEASURES,
                         "temperature", "rain_flag", "storm_flag")


# Weather stages of the training flow, keyed by panel row.

def fill_weather_panel_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.filled_panel_scope(spark, tables_dir).select("date", "location_id", "city_id", *weather.MEASURES)


def fill_weather_city_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.filled_city_scope(spark, tables_dir).select("date", "location_id", "city_id", *weather.MEASURES)


def weather_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.enriched(spark, tables_dir).select(*KEY, "temperature", "rain_flag", "storm_flag")


def weather_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, coverage = landed.coverage_audit(spark, tables_dir)
    return coverage
