"""What lies ahead and what was known when: forecasts for coming weeks, feature drift, and tip means as of each morning."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.functions import utc_day
from shiftcast.operators import drift, impute, ledger, rolling
from shiftcast.plans import features_flow, landed
from shiftcast.plans.forecaster import SCORING_START
from shiftcast.session import materialize
from shiftcast.sources.ledgers import read_ledgers, stack_records

ISSUE_DATE = date(2025, 8, 4)
DAYS_AHEAD = 28
HISTORY_ROWS = 56
#: Tips forecast too low cost 1.5 times as much as tips forecast too high; this quantile balances the two.
QUANTILE = 0.6
TRAILING_DATES = 7


def coming_weeks(panel: DataFrame, issue: date = ISSUE_DATE, days: int = DAYS_AHEAD) -> DataFrame:
    """Forecast the daily tips of every location for the ``days`` from ``issue`` on, from earlier rows alone.

    The forecast is a quantile of the location's tips on the same weekday over its last ``HISTORY_ROWS`` rows, or of all
    of these where it has no row on that weekday.
    """
    known = impute.impute_sales_tips(materialize(panel.filter(F.col("date") < F.lit(issue)), "known-panel"))
    latest = Window.partitionBy("location_id").orderBy(F.desc("date"))
    recent = known.select("location_id", "date", "daily_tips", F.row_number().over(latest).alias("age")).filter(F.col("age") <= HISTORY_ROWS)
    weekday = F.weekday("date")
    usual = lambda day: F.percentile(F.when(weekday == day, F.col("daily_tips")), QUANTILE)
    levels = recent.groupBy("location_id").agg(F.percentile("daily_tips", QUANTILE).alias("level"), F.array(*map(usual, range(7))).alias("by_weekday"))
    ahead = F.sequence(F.lit(issue), F.lit(issue + timedelta(days=days - 1)))
    return (levels.withColumn("date", F.explode(ahead))
            .select("location_id", "date", F.coalesce(F.get("by_weekday", weekday), "level", F.lit(0.0)).alias("pred_tips")))


def forecast_coming_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coming_weeks(landed.panel(spark, tables_dir))


def feature_drift_report(spark: SparkSession, tables_dir: str, start: date = SCORING_START) -> DataFrame:
    """Which model features have moved since the training period, which ends before ``start``."""
    frame = materialize(features_flow.build_feature_frame(spark, tables_dir), "feature-frame")
    return drift.feature_drift(frame, F.col("date") >= F.lit(start))


def known_tip_means(locations: DataFrame, shifts: DataFrame, records: DataFrame, start: datetime = ledger.PANEL_START,
                    end: datetime = ledger.PANEL_END, dates: int = TRAILING_DATES) -> DataFrame:
    """Each panel day's mean tips over the panel dates before it, as known that morning and as settled since."""
    tables = ledger.panel_from_ledgers(locations, shifts, records, start, end)
    panel = materialize(tables["panel"].select("location_id", "date", F.col("daily_tips").cast("double").alias("daily_tips")), "panel")
    settled = rolling.trailing_stats(panel, windows=(dates,)).select(
        "location_id", "date", F.col(f"n_obs_{dates}").alias("n_settled"), F.col(f"ma_{dates}").alias("ma_7_settled"))

    tips = (records.filter(F.col("ledger") == "tips").select("shift_id", "record_id", "amount", "created_at")
            .dropDuplicates(["shift_id", "record_id"]).join(tables["shifts"], "shift_id"))
    written = tips.groupBy("location_id", "day", F.date_add(utc_day("created_at"), 1).alias("known_from")).agg(F.sum("amount").alias("tips"))
    # One row per day of the reporting window: the panel dates that look back on it.
    onward = Window.orderBy("date").rowsBetween(1, dates)
    looks_back = panel.select("date").distinct().select(F.col("date").alias("day"), F.collect_list("date").over(onward).alias("mornings"))
    known = (written.join(F.broadcast(looks_back), "day").withColumn("morning", F.explode("mornings"))
             .filter(F.col("morning") >= F.col("known_from"))
             .groupBy("location_id", F.struct("day", "morning").alias("day"))
             .agg(F.lit(None).cast("decimal(28,2)").alias("total_sales"), F.sum("tips").alias("total_tips")))
    netted = ledger.net_event_amounts(known, tables["locations"])
    means = netted.groupBy("location_id", F.col("day.morning").alias("date")).agg(
        F.count("net_tips").alias("n_known"), F.avg(F.col("net_tips").cast("double")).alias("ma_7_known"))
    return (settled.join(means, ["location_id", "date"], "left").fillna(0, ["n_known"])
            .select("location_id", "date", "n_known", "ma_7_known", "n_settled", "ma_7_settled"))


def point_in_time_tip_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far tip records that arrive late distort the forecast's main input."""
    lg = read_ledgers(spark, tables_dir)
    return known_tip_means(lg.locations, lg.shifts, stack_records(lg.sales, lg.tips))
