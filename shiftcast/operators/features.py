"""Calendar features, the model's feature frame and its profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.functions import calendar_columns, week_start
from shiftcast.operators import rolling

# The model's numeric inputs, in model order.
FEATURE_COLUMNS = ("ma_7_fallback", "ma_28", "ewma_03", "baseline", "temperature", "precip_mm",
                   "rain_flag", "storm_flag", "dow_sin", "dow_cos", "woy_sin", "woy_cos", "mon_sin", "mon_cos")

SPARSE_ZERO_PCT = 90.0


def calendar_features(dates: DataFrame) -> DataFrame:
    """Weekday, ISO week, month, week start and cyclical encodings per date."""
    cal = calendar_columns("date")
    return dates.select("date").distinct().select(
        "date", cal["day_of_week"].alias("day_of_week"), cal["week_of_year"].alias("week_of_year"),
        cal["month"].alias("month"), week_start("date").alias("week_start"),
        *[cal[k].alias(k) for k in ("dow_sin", "dow_cos", "woy_sin", "woy_cos", "mon_sin", "mon_cos")])


def add_calendar(df: DataFrame) -> DataFrame:
    cal = calendar_columns("date")
    return df.withColumns({k: cal[k] for k in ("day_of_week", "week_of_year", "month", "dow_sin", "dow_cos",
                                               "woy_sin", "woy_cos", "mon_sin", "mon_cos")})


def add_history_features(df: DataFrame, lag: str = "row") -> DataFrame:
    """Rolling, EWMA and fallback features over imputed tips (one exchange by location)."""
    df = df.repartition("location_id")
    df = rolling.trailing_stats(df)
    df = rolling.weekday_mean(df)
    df = rolling.ewma(df)
    return rolling.fallback_baseline(df, lag=lag)


def assemble_feature_frame(df: DataFrame, features=FEATURE_COLUMNS) -> DataFrame:
    """Key, label and the ordered features; absent features become 0.0, nulls are kept."""
    cols = [F.col(c).cast("double").alias(c) if c in df.columns else F.lit(0.0).alias(c) for c in features]
    return df.filter(F.col("daily_tips").isNotNull()).select(
        "location_id", "city_id", "date", F.col("daily_tips").cast("double").alias("daily_tips"), *cols)


def feature_frame(enriched_imputed: DataFrame, lag: str = "row") -> DataFrame:
    return assemble_feature_frame(add_history_features(add_calendar(enriched_imputed), lag=lag))


def feature_profile(frame: DataFrame, features=FEATURE_COLUMNS, sparse_pct: float = SPARSE_ZERO_PCT) -> DataFrame:
    """Per feature: mean, sample std, percent of zero rows and a status, from one wide aggregate."""
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"),
                 F.try_divide(F.lit(100.0) * F.count_if(F.col(c) == 0), F.count("*")).alias(f"z{i}")]
    wide = frame.agg(*aggs)
    stack = ", ".join(f"'{c}', {i + 1}, m{i}, s{i}, z{i}" for i, c in enumerate(features))
    long = wide.selectExpr(f"stack({len(features)}, {stack}) as (feature, position, mean, std, pct_zero)")
    status = F.when(F.col("std") == 0, "constant").when(F.col("pct_zero") > sparse_pct, "sparse").otherwise("ok")
    return long.select("feature", F.col("position").cast("int"), F.col("mean").cast("double"),
                       F.col("std").cast("double"), F.col("pct_zero").cast("double"), status.alias("status"))
