"""Writers: exact round trips through the written files."""

import datetime as dt
import os
import tempfile

from shiftcast.sources import writers


def test_panel_export_round_trip_keeps_missing_amounts(spark):
    rows = [(dt.date(2024, 5, 1), 1, 12.5, None), (dt.date(2024, 5, 2), 1, None, 3.25),
            (dt.date(2024, 5, 1), 2, 0.0, -1.5)]
    df = spark.createDataFrame(rows, "date date, location_id bigint, daily_sales double, daily_tips double")
    out = os.path.join(tempfile.mkdtemp(prefix="writers-"), "panel")
    writers.write_panel_export(df, out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".csv"))
    assert writers.PANEL_MISSING_TEXT in text
    back = (spark.read.option("header", True).option("nullValue", writers.PANEL_MISSING_TEXT)
            .schema(df.schema).csv(out))
    assert sorted(back.collect()) == sorted(df.collect())


def test_city_weather_one_folder_per_city(spark):
    rows = [("Saint-Jean ", dt.date(2024, 1, 1), 1.0), ("saint-jean", dt.date(2024, 1, 2), 2.0),
            ("Halifax", dt.date(2024, 1, 1), 3.0)]
    df = spark.createDataFrame(rows, "city string, date date, temp_mean double")
    out = os.path.join(tempfile.mkdtemp(prefix="writers-"), "weather")
    writers.write_city_weather(df, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("city_slug="))
    assert len(folders) == 2
    back = spark.read.option("header", True).csv(out)
    assert back.count() == 3


def test_metrics_stack_daily_and_weekly(spark):
    daily = spark.createDataFrame([("val", 3, 1.5)], "split string, n bigint, mae double")
    weekly = spark.createDataFrame([("val", 1, 2.5, 0.1)], "split string, n bigint, mae double, bias double")
    out = os.path.join(tempfile.mkdtemp(prefix="writers-"), "metrics")
    writers.write_metrics(daily, weekly, out)
    back = {r["level"]: r for r in spark.read.json(out).collect()}
    assert back["daily"]["mae"] == 1.5 and back["daily"]["bias"] is None
    assert back["weekly"]["bias"] == 0.1


def test_files_of_a_panel_export_stay_small(spark, monkeypatch):
    """A reader takes a whole file at once, so a task with many rows writes several files."""
    monkeypatch.setattr(writers, "PANEL_RECORDS_PER_FILE", 2)
    df = spark.range(5).selectExpr("id location_id", "date'2024-05-01' date", "1.5D daily_sales", "null::double daily_tips").coalesce(1)
    out = os.path.join(tempfile.mkdtemp(prefix="writers-"), "panel")
    writers.write_panel_export(df, out)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 3
    back = spark.read.option("header", True).csv(out)
    assert sorted(int(r["location_id"]) for r in back.collect()) == [0, 1, 2, 3, 4]
