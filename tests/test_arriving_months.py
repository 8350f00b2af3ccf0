"""Forecasting with a saved model: months as they land, and the whole way from the raw tables."""

import math
import os
import tempfile
import threading
from datetime import date

import pytest
from pyspark.sql import functions as F
from shiftcast.plans import forecaster, jobs
from shiftcast.session import OUTPUT_DIR_CONF, side_by_side
from tests.conftest import data_root


def test_steps_run_side_by_side(spark):
    both = threading.Barrier(2, timeout=60)
    count = lambda n: lambda: (both.wait(), spark.range(n).count())[1]
    assert list(side_by_side(spark, [count(3), count(5)])) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        list(side_by_side(spark, [lambda: 1 / 0, lambda: 1]))


def test_forecast_from_the_raw_tables(spark):
    tables = os.path.join(data_root(), "odd")
    root = tempfile.mkdtemp(prefix="raw-")
    spark.conf.set(OUTPUT_DIR_CONF, root)
    try:
        got = jobs.forecast_from_raw_sources(spark, tables, epochs=2).collect()
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    (run,) = os.listdir(root)
    assert {"ledger_panel", "city_weather", "station_report", "model", "metrics", "daily_forecast", "weekly_forecast",
            "report"} <= set(os.listdir(f"{root}/{run}"))
    panel = spark.read.parquet(f"{root}/{run}/ledger_panel").where(F.col("date") >= F.lit(forecaster.SCORING_START))
    key = lambda r: (r.location_id, r.location_name, r.city_id or 0, r.date)
    assert got and sorted(map(key, got)) == sorted(map(key, panel.collect()))
    assert all(r.pred_tips is not None and math.isfinite(r.pred_tips) for r in got)
