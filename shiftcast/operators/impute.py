"""Tip-rate statistics and ratio imputation of missing sales or tips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcast.operators.ordering import global_exact_median

DEFAULT_TIP_RATE = 0.15
_INF = float("inf")


def row_tip_rate(sales: Column | str = "daily_sales", tips: Column | str = "daily_tips") -> Column:
    """tips / sales when both are present, sales is not 0 and the ratio is finite; else null."""
    s = F.col(sales) if isinstance(sales, str) else sales
    t = F.col(tips) if isinstance(tips, str) else tips
    r = F.try_divide(t, s)
    return F.when(s.isNotNull() & t.isNotNull() & (s != 0) & (F.abs(r) != F.lit(_INF)) & ~F.isnan(r), r)


def with_tip_rate(panel: DataFrame) -> DataFrame:
    return panel.withColumn("tip_rate", row_tip_rate().cast("double"))


def tip_rate_stats(rated: DataFrame) -> DataFrame:
    """Per location: exact median, mean, sample std and count of the row rates.

    A location's rates are bounded by its days, so the exact percentile buffer
    per group stays small.
    """
    return rated.groupBy("location_id").agg(
        F.median("tip_rate").alias("tip_rate_median"),
        F.avg("tip_rate").alias("tip_rate_mean"),
        F.stddev_samp("tip_rate").alias("tip_rate_std"),
        F.count("tip_rate").alias("count"))


def global_tip_rate(rated: DataFrame, default: float = DEFAULT_TIP_RATE) -> tuple[int, float]:
    """(number of rates, exact median of all row rates or ``default`` when there are none)."""
    n = rated.filter(F.col("tip_rate").isNotNull()).count()
    median = global_exact_median(rated, "tip_rate") if n else None
    return n, (default if median is None else median)


def impute_sales_tips(panel: DataFrame, default_rate: float = DEFAULT_TIP_RATE,
                      location_rates: DataFrame | None = None, global_rate: float | None = None) -> DataFrame:
    """Fill a missing amount from the other one using the location's or the global median rate.

    Sets ``imputed_sales`` / ``imputed_tips``; rows with both amounts missing
    become 0.0 with neither flag. ``tip_rate`` keeps the pre-imputation rate.
    Rates can be supplied (``location_rates`` with ``location_id,
    tip_rate_median`` and a ``global_rate``) or are fitted on ``panel``.
    """
    rated = with_tip_rate(panel)
    if location_rates is None:
        location_rates = tip_rate_stats(rated)
    if global_rate is None:
        median = global_exact_median(rated, "tip_rate")
        global_rate = default_rate if median is None else median
    rates = location_rates.select("location_id", F.col("tip_rate_median").alias("__rl"))
    joined = rated.join(rates, "location_id", "left")
    s, t, rl, rg = F.col("daily_sales"), F.col("daily_tips"), F.col("__rl"), F.lit(float(global_rate))
    tips_from_sales = s * F.coalesce(rl, rg)
    sales_from_tips = F.when(rl.isNotNull() & (rl != 0), t / rl) \
        .when(rg != 0, t / rg).otherwise(F.lit(0.0))
    out = joined.withColumns({
        "imputed_tips": s.isNotNull() & t.isNull(),
        "imputed_sales": t.isNotNull() & s.isNull(),
    }).withColumns({
        "daily_sales": F.when(s.isNotNull(), s).when(t.isNotNull(), sales_from_tips).otherwise(F.lit(0.0)),
        "daily_tips": F.when(t.isNotNull(), t).when(s.isNotNull(), tips_from_sales).otherwise(F.lit(0.0)),
    })
    return out.drop("__rl")


def tip_rate_summary(stats: DataFrame, imputed: DataFrame) -> DataFrame:
    """Tip-rate statistics plus counts of imputed sales and tips per location."""
    counts = imputed.groupBy("location_id").agg(
        F.count_if("imputed_sales").alias("imputed_sales"),
        F.count_if("imputed_tips").alias("imputed_tips"))
    return (stats.join(counts, "location_id", "left")
            .withColumns({"imputed_sales": F.coalesce("imputed_sales", F.lit(0)).cast("bigint"),
                          "imputed_tips": F.coalesce("imputed_tips", F.lit(0)).cast("bigint")}))
