"""Flows over the landed panel export and weather files (the training flow's inputs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions import parse_amount, parse_iso_date
from shiftcast.operators import impute, weather
from shiftcast.session import materialize
from shiftcast.sources.panel import read_panel_export
from shiftcast.sources.tables import read_table
from shiftcast.sources.weather_files import WEATHER_MEASURES, raw_weather_rows, read_weather_files

ATTACHED_COLS = ["date", "location_id", "city_id", "location_city", "daily_sales", "daily_tips",
                 *WEATHER_MEASURES]


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed landed panel, one row per location and date."""
    return read_panel_export(spark, tables_dir)


def panel_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed panel written once, for flows that read it several times."""
    return materialize(panel(spark, tables_dir), "typed-panel")


def coerce_amount_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct amount text of the landed panel with its parsed value."""
    raw = read_table(spark, tables_dir, "panel_export")
    texts = raw.select(F.col("daily_sales").alias("raw")).unionByName(raw.select(F.col("daily_tips").alias("raw")))
    return texts.filter(F.col("raw").isNotNull()).distinct().select("raw", parse_amount("raw").alias("value"))


def weather_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed city-day weather stacked from the landed files."""
    return read_weather_files(spark, tables_dir)


def attached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows with their city's weather for the same date (no filling)."""
    p = panel_table(spark, tables_dir)
    return weather.attach_weather(p, weather_table(spark, tables_dir)).select(*ATTACHED_COLS)


def filled_panel_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.fill_weather_panel_scope(attached(spark, tables_dir))


def filled_city_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.fill_weather_city_scope(attached(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training flow's enrichment: join, panel-scope fill and weather flags."""
    return weather.weather_flags(filled_panel_scope(spark, tables_dir))


def enriched_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched panel written once to the shared checkpoint folder.

    Imputation and the history features each read the panel several times;
    they scan this table instead of repeating the weather join and fills.
    """
    return materialize(enriched(spark, tables_dir), "enriched-panel")


def imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed panel with missing amounts imputed from tip rates, written once."""
    return materialize(impute.impute_sales_tips(panel_table(spark, tables_dir)), "imputed-panel")


def enriched_imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched panel with imputed amounts, written once: the input of the feature frame."""
    return materialize(impute.impute_sales_tips(enriched_table(spark, tables_dir)), "enriched-imputed-panel")


def coverage_audit(spark: SparkSession, tables_dir: str, threshold: float = 90.0) -> tuple[DataFrame, DataFrame]:
    """The stand-alone audit join (no de-duplication) and its per-city coverage."""
    raw_panel = read_table(spark, tables_dir, "panel_export")
    p = (raw_panel.withColumn("date", parse_iso_date("date")).filter(F.col("date").isNotNull())
         .select("line_no", "date", "location_id", "city_id", parse_amount("daily_sales").alias("daily_sales"),
                 parse_amount("daily_tips").alias("daily_tips")))
    w = (raw_weather_rows(spark, tables_dir).withColumn("date", parse_iso_date("date"))
         .filter(F.col("date").isNotNull())
         .select("city_id", "date", *[parse_amount(m).alias(m) for m in WEATHER_MEASURES]))
    joined = p.join(w, ["city_id", "date"], "left")
    return joined, weather.weather_coverage(joined, threshold)


def dataset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.dataset_counts(read_table(spark, tables_dir, "panel_export"),
                                  read_table(spark, tables_dir, "weather_files"))
