"""Each query against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from shiftcast.plans import features_flow, incremental, jobs, landed, ledger_flow, stations_flow
from shiftcast.plans.queries_sql import all_sql
from tests.conftest import data_root
from tests.frames import assert_same_rows, duckdb_rows, pandas_rows, spark_rows

# query name -> (flow, key columns)
CASES = {
    "read_panel_export": (landed.panel, ["location_id", "date"]),
    "coerce_amount_text": (landed.coerce_amount_text, ["raw"]),
    "read_weather_files": (landed.weather_table, ["city_id", "date"]),
    "attach_weather": (landed.attached, ["location_id", "date"]),
    "fill_weather_panel_scope": (features_flow.fill_weather_panel_scope, ["location_id", "date"]),
    "fill_weather_city_scope": (features_flow.fill_weather_city_scope, ["location_id", "date"]),
    "weather_flags": (features_flow.weather_flags, ["location_id", "date"]),
    "enrich_panel_with_weather": (jobs.enrich_panel_with_weather, ["location_id", "date"]),
    "weather_coverage_audit": (jobs.weather_coverage_audit, ["city_id"]),
    "dataset_counts": (landed.dataset_counts, ["source"]),
    "eligible_locations": (ledger_flow.eligible_locations_report, ["id"]),
    "eligible_shifts": (ledger_flow.eligible_shifts, ["shift_id"]),
    "daily_ledger_totals": (ledger_flow.daily_ledger_totals, ["location_id", "day"]),
    "encode_id_codes": (jobs.encode_id_codes, ["kind", "id"]),
    "upsert_daily_totals": (incremental.upsert_daily_totals, ["location_id", "day"]),
    "sales_day_spine": (ledger_flow.sales_day_spine, ["day"]),
    "net_event_amounts": (ledger_flow.net_event_amounts, ["location_id", "day"]),
    "event_netting_impact": (ledger_flow.event_netting_impact, ["location_id"]),
    "city_dictionary": (ledger_flow.city_dictionary, ["city_name"]),
    "location_dimension": (ledger_flow.location_dimension, ["location_id"]),
    "extract_daily_panel": (jobs.extract_daily_panel, ["location_id", "date"]),
    "ledger_quality_report": (jobs.ledger_quality_report, ["ledger", "check"]),
    "dedupe_ledger_records": (jobs.dedupe_ledger_records, ["ledger", "record_id"]),
    "quarantined_records": (ledger_flow.quarantined_records, ["ledger", "record_id"]),
    "late_arrival_profile": (ledger_flow.late_arrival_profile, ["location_id"]),
    "tip_rate_stats": (features_flow.tip_rate_stats, ["location_id"]),
    "global_tip_rate": (features_flow.global_tip_rate, None),
    "impute_sales_tips": (jobs.impute_sales_tips, ["location_id", "date"]),
    "tip_rate_summary": (features_flow.tip_rate_summary, ["location_id"]),
    "calendar_features": (features_flow.calendar_features, ["date"]),
    "trailing_stats": (features_flow.trailing_stats, ["location_id", "date"]),
    "weekday_mean": (features_flow.weekday_mean, ["location_id", "date"]),
    "city_prev_mean": (features_flow.city_prev_mean, ["location_id", "date"]),
    "city_prev_day_mean": (features_flow.city_prev_day_mean, ["location_id", "date"]),
    "global_prev_mean": (features_flow.global_prev_mean, ["location_id", "date"]),
    "fallback_baseline": (features_flow.fallback_baseline, ["location_id", "date"]),
    "daily_metrics": (features_flow.daily_metrics, ["split"]),
    "asymmetric_loss": (features_flow.asymmetric_loss, ["split"]),
    "weekly_rollup": (features_flow.weekly_rollup, ["split", "location_id", "week"]),
    "weekly_metrics": (features_flow.weekly_metrics, ["split"]),
    "location_performance": (jobs.location_performance, ["location_id"]),
    "best_worst_locations": (features_flow.best_worst_locations, ["list", "rank"]),
    "relative_error_outliers": (features_flow.relative_error_outliers, ["rank"]),
    "residual_pairs": (features_flow.residual_pairs, ["location_id", "week"]),
    "residual_summary": (jobs.residual_summary, ["location_id"]),
    "forecast_series": (jobs.forecast_series, ["list", "location_id", "week"]),
    "rain_tip_effect": (features_flow.rain_tip_effect, ["city_id"]),
    "split_panel_by_time": (features_flow.split_panel_by_time, ["location_id", "date"]),
    "build_targets": (features_flow.build_targets, ["location_id", "date"]),
    "trailing_mean_backtest": (features_flow.trailing_mean_backtest, ["rank"]),
    "city_name_keys": (stations_flow.city_name_keys, ["raw_city"]),
    "station_valid_counts": (stations_flow.station_valid_counts, ["station_id"]),
    "canonical_station_daily": (stations_flow.canonical_station_daily, ["station_id", "date"]),
    "flatten_station_catalog": (stations_flow.flatten_station_catalog, ["tier", "seq"]),
    "geocode_cities": (jobs.geocode_cities, ["city_id"]),
    "apply_station_overrides": (stations_flow.apply_station_overrides, ["city_id"]),
    "stations_in_box": (stations_flow.stations_in_box, ["city_id", "pad_deg", "seq"]),
    "stations_within_radius": (stations_flow.stations_within_radius, ["city_id", "radius_km", "rank"]),
    "station_candidate_scores": (stations_flow.station_candidate_scores, ["city_id", "tier", "step", "rank"]),
    "select_city_stations": (stations_flow.select_city_stations, ["city_id"]),
    "build_city_weather": (jobs.build_city_weather, ["city_id", "date"]),
    "station_report": (jobs.station_report, ["city_id"]),
    "station_switch_impact": (stations_flow.station_switch_impact, ["city_id", "measure"]),
    "reconcile_landed_panel": (jobs.reconcile_landed_panel, ["location_id"]),
}

SCALES = [s for s in os.environ.get("SHIFTCAST_TEST_SCALES", "sf0.01,odd").split(",") if s]


def test_every_reference_sql_has_a_case():
    assert set(all_sql()) <= set(CASES)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    tables_dir = os.path.join(data_root(), scale)
    flow, key = CASES[name]
    df = flow(spark, tables_dir)
    cols = df.columns
    want = duckdb_rows(all_sql()[name], tables_dir)
    assert list(want.columns) == cols, f"columns {list(want.columns)} != {cols}"
    key_idx = [cols.index(k) for k in key] if key else None
    assert_same_rows(spark_rows(df, cols), pandas_rows(want, cols), cols, key_idx)
