"""Flows from the operational ledgers: eligibility, totals, netting, the dense panel and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions import city_key
from shiftcast.operators import encode, ledger
from shiftcast.session import materialize
from shiftcast.sources.ledgers import read_ledgers, stack_records
from shiftcast.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str):
    lg = read_ledgers(spark, tables_dir)
    return lg, stack_records(lg.sales, lg.tips)


def eligible_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.eligible_locations(read_ledgers(spark, tables_dir).locations)


def eligible_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.eligible_shifts(read_ledgers(spark, tables_dir).shifts)


def daily_ledger_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg, records = _inputs(spark, tables_dir)
    return ledger.daily_ledger_totals(records, ledger.eligible_shifts(lg.shifts))


def sales_day_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg, records = _inputs(spark, tables_dir)
    return ledger.sales_day_spine(records, ledger.eligible_shifts(lg.shifts))


def net_event_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg, records = _inputs(spark, tables_dir)
    tasks = ledger.tasks_for(records)
    totals = ledger.daily_ledger_totals(records, ledger.eligible_shifts(lg.shifts), tasks)
    return ledger.net_event_amounts(totals, ledger.eligible_locations(lg.locations), tasks)


def event_netting_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg, records = _inputs(spark, tables_dir)
    tasks = ledger.tasks_for(records)
    totals = ledger.daily_ledger_totals(records, ledger.eligible_shifts(lg.shifts), tasks)
    return ledger.event_netting_impact(totals, ledger.eligible_locations(lg.locations), tasks)


def city_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.city_dictionary(eligible_locations(spark, tables_dir))


def extend_saved_city_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City codes that keep those of the landed panel, and number only new cities."""
    saved = read_table(spark, tables_dir, "panel_export").select(city_key("location_city").alias("city_name"), "city_id")
    return encode.extend_city_codes(city_dictionary(spark, tables_dir), saved)


def location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    locs = eligible_locations(spark, tables_dir)
    return ledger.location_dimension(locs, ledger.city_dictionary(locs))


def extract_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    lg, records = _inputs(spark, tables_dir)
    return ledger.panel_from_ledgers(lg.locations, lg.shifts, records)


def extract_daily_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense, event-netted location-by-day panel with exact decimal amounts."""
    return extract_tables(spark, tables_dir)["panel"]


def ledger_panel_doubles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extracted panel with amounts as doubles, ready for the training-flow operators.

    Written once to the checkpoint folder: imputation and the history features
    read it several times, and each read would otherwise redo the extraction.
    """
    p = extract_daily_panel(spark, tables_dir)
    return materialize(p.withColumns({"daily_sales": F.col("daily_sales").cast("double"),
                                      "daily_tips": F.col("daily_tips").cast("double")}), "ledger-panel")


def ledger_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg, records = _inputs(spark, tables_dir)
    return ledger.ledger_quality_report(records, lg.shifts, ledger.eligible_shifts(lg.shifts))


def dedupe_ledger_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg, records = _inputs(spark, tables_dir)
    clean, _ = ledger.clean_ledger_records(records, lg.shifts)
    return clean


def quarantined_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose shift is missing from the shifts table, with the reason they were set aside."""
    lg, records = _inputs(spark, tables_dir)
    _, orphans = ledger.clean_ledger_records(records, lg.shifts)
    return orphans


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg, records = _inputs(spark, tables_dir)
    return ledger.late_arrival_profile(records, lg.shifts)


def eligible_locations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible locations with their city key (the published columns)."""
    return eligible_locations(spark, tables_dir).select("id", "name", "nickname", "city_key", "province",
                                                        "event_location_id")
