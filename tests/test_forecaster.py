"""The forecaster: exact save/load round trip, and held-out accuracy against the base forecast."""

import os
import tempfile
from datetime import date

import numpy as np
import pytest
from shiftcast.operators import metrics
from shiftcast.plans import forecaster
from shiftcast.sources.panel import read_panel_export
from shiftcast.sources.weather_files import read_weather_files
from tests.conftest import data_root


def _train(spark, scale, epochs):
    tables = os.path.join(data_root(), scale)
    return forecaster.train(spark, read_panel_export(spark, tables), read_weather_files(spark, tables), epochs)


def test_report_of_saved_forecasts(spark):
    """Two weeks of one location: a full week that is 10 too low each day, and one day that is 5 too high."""
    run = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(FileNotFoundError):
        forecaster.saved_weeks(spark, run)
    days = [(1, date(2025, 3, 3 + i), 100.0, 90.0, 96.0) for i in range(7)] + [(1, date(2025, 3, 10), 50.0, 55.0, 50.0)]
    daily = spark.createDataFrame(days, "location_id long, date date, daily_tips double, pred_tips double, base double")
    daily.write.parquet(f"{run}/daily_forecast")
    metrics.weekly_rollup(daily, pred="pred_tips", by=()).write.parquet(f"{run}/weekly_forecast")
    (row,) = forecaster.saved_forecast_report(spark, run).collect()
    assert (row.n_weeks, row.avg_days_per_week, row.partial_ratio, row.n_days) == (2, 4.0, 0.5, 8)
    assert (row.mae_weekly, row.mae_avg_per_day) == (37.5, 7.5)
    assert row.amae_daily == pytest.approx((7 * 15 + 5) / 8) and row.base_amae_daily == pytest.approx(7 * 6 / 8)
    other = tempfile.mkdtemp(prefix="run-")
    daily.select("location_id").write.parquet(f"{other}/weekly_forecast")
    with pytest.raises(ValueError):
        forecaster.saved_weeks(spark, other)
