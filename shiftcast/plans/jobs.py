"""Jobs: a flow's result plus the side outputs a production run keeps.

Each job computes its flow, writes the tables, exports and reports that go
with it into a fresh run folder, and returns the flow's result. The run folder
is ``<shiftcast.output.dir>/<job>-<id>`` when the session names an output
folder, else a fresh folder under the shared checkpoint root. Nothing already
there is replaced: every write goes to a new folder.

Ordered reports are written with a global sort, which Spark runs as a range
shuffle, so the files of the folder read back in that order.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.operators import features, impute, ledger, metrics, reconcile, stations, weather
from shiftcast.plans import arriving_months, features_flow, forecaster, landed, ledger_flow, outlook, stations_flow
from shiftcast.session import output_dir, scratch_path, side_by_side
from shiftcast.sources import writers
from shiftcast.sources.ledgers import read_ledgers, stack_records
from shiftcast.sources.panel import read_panel_csv, read_panel_export
from shiftcast.sources.station_exports import read_station_exports
from shiftcast.sources.stations import read_catalog_documents
from shiftcast.sources.tables import require_columns
from shiftcast.sources.weather_files import read_weather_files, read_weather_folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    root = output_dir(spark)
    if root:
        return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")
    return scratch_path(spark, f"outputs-{job}")


def _keep(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table of the run and return the written table."""
    path = os.path.join(folder, name)
    writers.write_table(df, path)
    return df.sparkSession.read.parquet(path)


# Ledger jobs.

def extract_daily_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense panel as a date-partitioned table and as CSV, with its dimension and city dictionary."""
    out = run_folder(spark, "extract_daily_panel")
    t = ledger_flow.extract_tables(spark, tables_dir)
    panel = _keep(t["panel"], out, "panel_parquet")
    # The writer sorts each task's rows by date, so over larger panels the rows are dealt among more tasks.
    tasks = ledger.tasks_for(panel)
    by_date = panel.repartition(tasks, "date") if tasks else panel
    writers.write_table(by_date, os.path.join(out, "panel_by_date"), partition_by=("date",))
    writers.write_panel_export(panel, os.path.join(out, "panel_csv"))
    writers.write_table(t["dimension"], os.path.join(out, "location_dimension"))
    writers.write_table(t["dictionary"], os.path.join(out, "city_dictionary"))
    return panel


def dedupe_ledger_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean distinct records, with orphans (shift missing) quarantined with their reason."""
    out = run_folder(spark, "dedupe_ledger_records")
    lg = read_ledgers(spark, tables_dir)
    clean, orphans = ledger.clean_ledger_records(stack_records(lg.sales, lg.tips), lg.shifts)
    writers.write_table(orphans, os.path.join(out, "quarantine"))
    return _keep(clean, out, "clean_records")


def ledger_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report, with orphan records quarantined to a side table."""
    out = run_folder(spark, "ledger_quality_report")
    writers.write_table(ledger_flow.quarantined_records(spark, tables_dir), os.path.join(out, "quarantine"))
    return _keep(ledger_flow.ledger_quality_report(spark, tables_dir), out, "report")


def extend_saved_city_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extended city dictionary, written with the location dimension that uses its codes."""
    out = run_folder(spark, "extend_saved_city_codes")
    codes = _keep(ledger_flow.extend_saved_city_codes(spark, tables_dir), out, "city_dictionary")
    dimension = ledger.location_dimension(ledger_flow.eligible_locations(spark, tables_dir), codes)
    writers.write_table(dimension, os.path.join(out, "location_dimension"))
    return codes


def reconcile_landed_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the landed panel and a fresh extract per location, with the location-days that differ."""
    out = run_folder(spark, "reconcile_landed_panel")
    pairs = _keep(reconcile.matched_days(landed.panel(spark, tables_dir), ledger_flow.ledger_panel_doubles(spark, tables_dir)), out, "pairs")
    writers.write_table(reconcile.changed_days(pairs), os.path.join(out, "changed_days"))
    return _keep(reconcile.changes_per_location(pairs), out, "report")


# Landed-panel and weather jobs.

def enrich_panel_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather-enriched panel; fails when no weather file can be read."""
    read_weather_files(spark, tables_dir)
    return features_flow.enrich_panel_with_weather(spark, tables_dir)


def weather_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city coverage, with the joined audit rows written in (location_id, date) order."""
    out = run_folder(spark, "weather_coverage_audit")
    joined, coverage = landed.coverage_audit(spark, tables_dir)
    writers.write_table(joined.orderBy("location_id", "date", "line_no"), os.path.join(out, "joined_rows"))
    return _keep(coverage, out, "coverage")


def impute_sales_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed panel rows, with the per-location tip rate summary written beside them."""
    out = run_folder(spark, "impute_sales_tips")
    writers.write_table(features_flow.tip_rate_summary(spark, tables_dir), os.path.join(out, "tip_rate_summary"))
    return _keep(features_flow.impute_sales_tips(spark, tables_dir), out, "imputed_panel")


def build_feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's feature frame, persisted for training, with the imputed panel it came from."""
    out = run_folder(spark, "build_feature_frame")
    imputed = landed.enriched_imputed(spark, tables_dir)
    writers.write_table(imputed, os.path.join(out, "imputed_panel"))
    return _keep(features.feature_frame(imputed), out, "feature_frame")


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feature profile of the feature frame, written as a report."""
    out = run_folder(spark, "feature_profile")
    return _keep(features_flow.feature_profile(spark, tables_dir), out, "profile")


def fit_feature_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted scaler, saved into the run's model folder."""
    out = run_folder(spark, "fit_feature_scaler")
    return _keep(features_flow.fit_feature_scaler(spark, tables_dir), out, os.path.join("model", "scaler"))


def encode_id_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted id dictionaries, saved into the run's model folder."""
    out = run_folder(spark, "encode_id_codes")
    return _keep(forecaster.encode_id_codes(spark, tables_dir), out, os.path.join("model", "dictionaries"))


# Reports over the base forecast.

def location_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-location weekly error, written sorted by mean per-day error."""
    out = run_folder(spark, "location_performance")
    perf = features_flow.location_performance(spark, tables_dir)
    return _keep(perf.orderBy(F.col("mae_avg_per_day").asc_nulls_last(), "location_id"), out, "report")


def forecast_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly series of the best and worst locations, written by list, location and week."""
    out = run_folder(spark, "forecast_series")
    series = features_flow.forecast_series(spark, tables_dir)
    return _keep(series.orderBy("list", "location_id", "week"), out, "series")


def residual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual summary per location (worst first), written with the residual pairs."""
    out = run_folder(spark, "residual_summary")
    pairs = _keep(features_flow.residual_pairs(spark, tables_dir), out, "pairs")
    summary = metrics.residual_summary(pairs)
    return _keep(summary.orderBy(F.col("mae_resid").desc_nulls_last(), "location_id"), out, "summary")


# Files as they arrive.

def ingest_station_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily weather from the station exports in ``folder``, with a list of the files that gave none."""
    out = run_folder(spark, "ingest_station_exports")
    daily, missed = read_station_exports(spark, folder)
    writers.write_table(missed, os.path.join(out, "files_without_rows"))
    return _keep(daily, out, "station_daily")


def ingest_station_catalogs(spark: SparkSession, features_folder: str, index_folder: str) -> DataFrame:
    """One typed station table from both catalogs' JSON documents, with a list of those that can't be read."""
    out = run_folder(spark, "ingest_station_catalogs")
    catalog, unreadable = read_catalog_documents(spark, features_folder, index_folder)
    writers.write_table(unreadable, os.path.join(out, "unreadable_documents"))
    return _keep(catalog, out, "station_catalog")


def load_weather_folder(spark: SparkSession, folder: str) -> DataFrame:
    """What each weather file in ``folder`` brought; the rows of those that load are written as one typed table."""
    out = run_folder(spark, "load_weather_folder")
    rows, report = read_weather_folder(spark, folder)
    report = _keep(report, out, "report")
    if report.where("status = 'loaded'").isEmpty():
        raise FileNotFoundError(f"no weather file in {folder} can be loaded")
    writers.write_table(rows, os.path.join(out, "weather"))
    return report


def reload_panel_csv(spark: SparkSession, panel_folder: str, cities_folder: str) -> DataFrame:
    """The exported panel, typed again; malformed records are set aside, and the city list is checked."""
    out = run_folder(spark, "reload_panel_csv")
    cities = require_columns(spark.read.option("header", True).csv(cities_folder), ("city_name", "city_id"), "city list")
    writers.write_table(cities.withColumn("city_id", F.col("city_id").cast("long")), os.path.join(out, "city_dictionary"))
    panel, malformed = read_panel_csv(spark, panel_folder)
    writers.write_table(malformed, os.path.join(out, "malformed_records"))
    return _keep(panel, out, "panel")


# Station and weather-building jobs.

def geocode_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded panel cities, written as a table."""
    out = run_folder(spark, "geocode_cities")
    return _keep(stations_flow.geocode_cities(spark, tables_dir), out, "geocoded_cities")


def _station_outputs(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the city-to-station map, the per-city weather folders and the ordered station report."""
    cities, walk = stations_flow.city_walk(spark, tables_dir)
    selection = _keep(stations.select_city_stations(cities, walk), out, "city_stations")
    city_w = _keep(stations.city_weather(selection, stations_flow.canonical_station_daily(spark, tables_dir)),
                   out, "city_weather")
    writers.write_city_weather(city_w, os.path.join(out, "city_weather_files"))
    report = stations.station_report(cities, selection, city_w)
    ordered = report.orderBy(F.col("ok").asc(), F.col("n_days").desc(), "city_id")
    return selection, city_w, _keep(ordered, out, "station_report")


def build_city_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather per city from its chosen station: one folder per city, and the station report."""
    _, city_w, _ = _station_outputs(spark, tables_dir, run_folder(spark, "build_city_weather"))
    return city_w


def station_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station report (failures first, then most days), with the city-to-station map."""
    _, _, report = _station_outputs(spark, tables_dir, run_folder(spark, "station_report"))
    return report


def ledger_panel_with_station_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger panel joined to station-built weather, with every stage's outputs and a coverage summary."""
    out = run_folder(spark, "ledger_panel_with_station_weather")
    panel = _keep(ledger_flow.ledger_panel_doubles(spark, tables_dir), out, "ledger_panel")
    _, city_w, _ = _station_outputs(spark, tables_dir, out)
    joined = weather.attach_weather(panel.select("date", "location_id", "city_id", "daily_sales", "daily_tips"),
                                    city_w)
    writers.write_table(weather.weather_coverage(joined), os.path.join(out, "weather_coverage"))
    filled = weather.weather_flags(weather.fill_weather_panel_scope(joined, tasks=ledger.tasks_for(panel)))
    return _keep(filled.select("date", "location_id", "city_id", "daily_sales", "daily_tips", *weather.MEASURES,
                               "temperature", "rain_flag", "storm_flag"), out, "panel_with_weather")


def forecast_coming_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily tips of the four weeks after the issue date, written as a table."""
    out = run_folder(spark, "forecast_coming_weeks")
    return _keep(outlook.forecast_coming_weeks(spark, tables_dir), out, "forecast")


# Forecaster jobs.

def train_tip_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, then write the model, metrics, predictions, loss history and diagnostics of the run."""
    out = run_folder(spark, "train_tip_forecaster")
    result = forecaster.train_tip_forecaster(spark, tables_dir, out_dir=out)
    imputed = spark.read.parquet(os.path.join(out, "imputed_panel"))
    summary = impute.tip_rate_summary(impute.tip_rate_stats(imputed), imputed)
    writers.write_table(summary, os.path.join(out, "tip_rate_summary"))
    return result


def score_tip_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the earlier rows, save and reload the model, score the later rows, write the forecasts."""
    out = run_folder(spark, "score_tip_forecast")
    return forecaster.score_tip_forecast(spark, tables_dir, model_dir=os.path.join(out, "model"), out_dir=out)


def trained_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the later rows and report the saved forecasts' error per location, with the series of the best and worst."""
    out = run_folder(spark, "trained_forecast_report")
    forecaster.score_tip_forecast(spark, tables_dir, model_dir=os.path.join(out, "model"), out_dir=out)
    report = forecaster.saved_forecast_report(spark, out)
    report = _keep(report.orderBy(F.col("mae_avg_per_day").asc_nulls_last(), "location_id"), out, "report")
    series = metrics.forecast_series(forecaster.saved_weeks(spark, out), metrics.best_worst_locations(report))
    writers.write_table(series.orderBy("list", "location_id", "week"), os.path.join(out, "series"))
    writers.write_table(metrics.relative_error_outliers(report), os.path.join(out, "relative_error_outliers"))
    return report


def forecast_from_raw_sources(spark: SparkSession, tables_dir: str, epochs: int = forecaster.DEFAULT_EPOCHS) -> DataFrame:
    """From ledgers, station catalogs and station exports to a trained model and its forecasts for the later rows.

    Writes the panel, the cities' weather and station report, the model with its metrics, the daily and weekly forecasts, and
    their error per location.
    """
    out = run_folder(spark, "forecast_from_raw_sources")
    panel, (_, city_w, _) = side_by_side(spark, [
        lambda: _keep(ledger_flow.ledger_panel_doubles(spark, tables_dir), out, "ledger_panel"),
        lambda: _station_outputs(spark, tables_dir, out)])
    columns = panel.select("date", "location_id", "city_id", "daily_sales", "daily_tips")
    preds = forecaster.train_then_forecast(spark, columns, city_w, out, epochs=epochs)
    report = forecaster.saved_forecast_report(spark, out)
    writers.write_table(report.orderBy(F.col("mae_avg_per_day").asc_nulls_last(), "location_id"), os.path.join(out, "report"))
    names = panel.select("location_id", "date", "location_name")
    return preds.join(names, ["location_id", "date"]).select("location_id", "location_name", "city_id", "date", "daily_tips", "pred_tips")


def score_arriving_months(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Forecast the landed panel month by month with the model saved at ``model_path``, and write the weekly forecast."""
    out = run_folder(spark, "score_arriving_months")
    daily = arriving_months.forecast_new_months(spark, read_panel_export(spark, tables_dir), read_weather_files(spark, tables_dir),
                                                forecaster.SCORING_START, model_path, os.path.join(out, "forecasts"))
    writers.write_table(metrics.weekly_rollup(daily, pred="pred_tips", by=()), os.path.join(out, "weekly_forecast"))
    return daily.select("location_id", "city_id", "date", "pred_tips")
