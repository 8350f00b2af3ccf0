"""Files as they arrive: station exports, station catalogs, weather folders and the exported panel. All are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import tempfile

import pytest

from shiftcast.sources.panel import read_panel_csv
from shiftcast.sources.station_exports import read_station_exports
from shiftcast.sources.weather_files import read_weather_folder
from shiftcast.sources.writers import write_panel_export


def folder(files: dict[str, str | bytes]) -> str:
    path = tempfile.mkdtemp(prefix="arriving-")
    for name, content in files.items():
        with open(os.path.join(path, name), "wb") as f:
            f.write(content if isinstance(content, bytes) else content.encode())
    return path


def test_station_exports(spark):
    files = {
        # A preamble with a comma, quoted fields, an empty column before the real one, a flag column and a repeated date.
        "11.csv": 'Station 11, north\n\nMax Temp Flag,"Max Temp, old",Max Temp (C),Date/Time,Total Precip (mm)\n'
                  'M,,7.5,2024-01-02,"1.5"\nM,, 8 ,2024-01-02,2\n,,M,2024-01-03,\n,,9,2023-12-31,1\n,,9,n/a,1\n',
        # The same columns in another order.
        "12.csv": 'DATE,TEMP_MAX,precip mm\n2024-01-02,7.5,1.5\n2024-01-03,M\n',
        # A line per measure; the first metric for the mean is empty throughout.
        "13.csv": "Value,Metric,Date\n,mean temp,2024-01-02\n4,avg temp,2024-01-02\n7,avg temp,2024-01-02\nx,avg temp,2024-01-03\n9,avg temp flag,2024-01-03\n",
        "14.csv": "2024-01-02,5\n", "15.csv": "\n", "16.csv": "Date,Max Temp\n2022-01-01,4\n",
    }
    daily, missed = read_station_exports(spark, folder(files))
    first, second = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    assert {tuple(r) for r in daily.collect()} == {
        (11, first, 7.5, None, None, 1.5), (11, second, None, None, None, None), (12, first, 7.5, None, None, 1.5),
        (12, second, None, None, None, None), (13, first, None, None, 5.5, None), (13, second, None, None, None, None)}
    assert {r.file_name: r.reason for r in missed.collect()} == {
        "14.csv": "no header with lines after it", "15.csv": "no header with lines after it", "16.csv": "no dated line in range"}


def test_weather_folder(spark):
    files = {"weather_st_john.csv": "temp_mean,date\n5,2024-01-01\nM, 2024-01-01 \n6,never\n", "weather_a b+c%20.csv": "date,city_id\n2024-02-01,3\n",
             "weather_x.csv": "day,temp_max\n2024-01-01,5\n", "weather_y.csv": b"date,temp_max\n2024-01-01,\xff\n", "other.csv": "date\n2024-01-01\n"}
    rows, report = read_weather_folder(spark, folder(files))
    day = dt.date(2024, 1, 1)
    assert {tuple(r) for r in report.collect()} == {
        ("weather_st_john.csv", "st_john", "loaded", 3, 1, day, day, 3, 2),
        ("weather_a b+c%20.csv", "a b+c%20", "loaded", 1, 1, dt.date(2024, 2, 1), dt.date(2024, 2, 1), 0, 0),
        ("weather_x.csv", "x", "no date", *[None] * 6), ("weather_y.csv", "y", "unreadable", *[None] * 6)}
    assert rows.count() == 4 and rows.where("city = 'a b+c%20'").first().city_id == 3


def test_panel_export_reads_back_unchanged(spark):
    names = ['a,b', '"quoted"', 'say "x", then', "back\\slash\\", '\\"', " padded\t", "two\nlines", "two\r\nlines", "lone\rreturn", "Missing Data", "é", None]
    amount = decimal.Decimal("12345678901234567890.12")
    rows = [(dt.date(2024, 1, i + 1), i, n, n, i, amount if i % 2 else None, decimal.Decimal("0.10")) for i, n in enumerate(names)]
    panel = spark.createDataFrame(rows, "date date, location_id long, location_name string, location_city string, city_id long, "
                                        "daily_sales decimal(28,2), daily_tips decimal(28,2)")
    path = os.path.join(tempfile.mkdtemp(prefix="panel-"), "csv")
    write_panel_export(panel.coalesce(1), path)
    (part,) = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, part), newline="") as f:
        header, rest = f.read().split("\n", 1)
    broken = folder({"panel.csv": f"{header}\n2024-01-01,77\n{rest}2024-01-02,78\n"})
    back, malformed = read_panel_csv(spark, broken)
    assert back.schema.simpleString() == panel.schema.simpleString()
    assert sorted(map(tuple, back.collect())) == sorted(rows) and {r.record for r in malformed.collect()} == {"2024-01-01,77", "2024-01-02,78"}
    with pytest.raises(ValueError):
        read_panel_csv(spark, folder({"panel.csv": "date,location_id\n2024-01-01,1\n"}))
