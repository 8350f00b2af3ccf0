"""Sketch-based estimates for dashboards: no exact sort or distinct set per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.operators import impute, ledger
from shiftcast.plans import landed
from shiftcast.sources.ledgers import read_ledgers

QUANTILE_ACCURACY = 10000


def approx_daily_active_locations(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact eligible shift count and a HyperLogLog++ estimate of active locations."""
    shifts_ok = ledger.eligible_shifts(read_ledgers(spark, tables_dir).shifts)
    return shifts_ok.groupBy("day").agg(F.count("*").alias("n_shifts"),
                                        F.approx_count_distinct("location_id", rsd).alias("active_locations_approx"))


def approx_global_tip_rate(spark: SparkSession, tables_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Count of row tip rates and a sketch estimate of their median."""
    rated = impute.with_tip_rate(landed.panel(spark, tables_dir))
    return rated.agg(F.count("tip_rate").alias("n_rates"),
                     F.percentile_approx("tip_rate", 0.5, accuracy).alias("tip_rate_median_approx"))


def approx_location_tip_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per location: days with tips and sketch estimates of the 10th, 50th and 90th percentiles."""
    p = landed.panel(spark, tables_dir).filter(F.col("daily_tips").isNotNull())
    q = F.percentile_approx("daily_tips", [0.1, 0.5, 0.9], accuracy)
    out = p.groupBy("location_id").agg(F.count("*").alias("n_days"), q.alias("__q"))
    return out.select("location_id", "n_days", *[F.col("__q")[i].alias(n)
                                                 for i, n in enumerate(("tips_p10", "tips_p50", "tips_p90"))])
