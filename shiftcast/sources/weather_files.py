"""Landed per-city weather files, stacked into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions import lenient_int, parse_amount, parse_iso_date, strip_ws
from shiftcast.operators.ordering import first_per_key
from shiftcast.session import materialize
from shiftcast.sources.delimited import file_names, position, read_lines, with_header
from shiftcast.sources.tables import normalize_headers, read_table, require_columns

WEATHER_MEASURES = ("temp_max", "temp_min", "temp_mean", "precip_mm")


def raw_weather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_headers(read_table(spark, tables_dir, "weather_files"))


def typed_weather(raw: DataFrame) -> DataFrame:
    """One typed row per (city_id, date) from stacked weather file lines.

    Files whose ``city`` is null on every line are skipped, as files without a
    city column. The first line in (file_name, line_no) order wins a key.
    Measures absent from the input become null columns.
    """
    raw = require_columns(raw, ("file_name", "date", "city_id", "city"), "weather files")
    for m in WEATHER_MEASURES:
        if m not in raw.columns:
            raw = raw.withColumn(m, F.lit(None).cast("string"))
    files_with_city = (raw.groupBy("file_name")
                       .agg(F.count("city").alias("_n_city"))
                       .filter(F.col("_n_city") > 0)
                       .select("file_name"))
    typed = (raw.join(files_with_city, "file_name", "left_semi")
             .withColumn("city", F.lower(strip_ws("city")))
             .withColumn("date", parse_iso_date("date"))
             .filter(F.col("date").isNotNull() & F.col("city_id").isNotNull())
             .select("file_name", "line_no", "city_id", "date", "city",
                     *[parse_amount(m).alias(m) for m in WEATHER_MEASURES]))
    first = first_per_key(typed, ["city_id", "date"], ["file_name", "line_no"])
    return first.select("city_id", "date", "city", *WEATHER_MEASURES)


def read_weather_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack the landed weather files; fails when no file can be used."""
    weather = typed_weather(raw_weather_rows(spark, tables_dir))
    if weather.isEmpty():
        raise FileNotFoundError("no usable weather file: every file lacks a city or a valid row")
    return weather


def read_weather_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows of all files ``weather_<city>.csv`` in ``folder``, and a report with a row per file.

    The city comes from the file name, the columns from each file's first line, in any order. Files that are not valid
    UTF-8 (status 'unreadable') or have no date column ('no date') give no rows and don't keep the others from loading.
    Rows have ``file_name``, ``city``, ``date`` (null if invalid), ``city_id`` and the measures.
    """
    pattern = "weather_*.csv"
    lines = read_lines(spark, folder, pattern)
    broken = lines.groupBy("file_name").agg(F.bool_or(~F.is_valid_utf8("line")).alias("broken")).where("broken")
    data = with_header(lines.join(broken, "file_name", "left_anti"), F.trim("line") != "")
    of = lambda name: F.get("values", position("names", lambda n: F.lower(F.trim(n)) == name))
    city = F.regexp_extract("file_name", r"(?s)^weather_(.*)\.csv$", 1).alias("city")
    rows = materialize(data.where(position("names", lambda n: F.lower(F.trim(n)) == "date").isNotNull()).select(
        "file_name", city, parse_iso_date(of("date")).alias("date"), lenient_int(of("city_id")).alias("city_id"),
        *(parse_amount(of(m)).alias(m) for m in WEATHER_MEASURES)), "weather-folder")
    brought = rows.groupBy("file_name").agg(
        F.count("*").alias("n_rows"), F.countDistinct("date").alias("n_dates"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_if(F.col("city_id").isNull()).alias("n_no_city_id"), F.count("temp_mean").alias("n_temp_mean"))
    report = file_names(spark, folder, pattern).join(brought, "file_name", "left").join(broken, "file_name", "left")
    status = F.when(F.col("n_rows").isNotNull(), "loaded").when(F.col("broken"), "unreadable").otherwise("no date")
    return rows, report.select("file_name", city, status.alias("status"), *brought.columns[1:])


__all__ = ["WEATHER_MEASURES", "raw_weather_rows", "typed_weather", "read_weather_files", "read_weather_folder"]
