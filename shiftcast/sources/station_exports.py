"""Daily station exports as they arrive: text files with preambles, and headers that differ from file to file.

A file has either one line per day with a column per measure, or one line per day and measure (date, metric, value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions import parse_amount, parse_iso_date
from shiftcast.session import materialize
from shiftcast.sources.delimited import file_names, position, read_lines, with_header
from shiftcast.sources.stations import WEATHER_END, WEATHER_START
from shiftcast.sources.weather_files import WEATHER_MEASURES

METRIC_HEADERS = ("metric", "measure", "element")
VALUE_HEADERS = ("value", "reading")


def measure_of(name: Column) -> Column:
    """The weather measure that a column or metric name stands for, or null. Flag columns stand for none."""
    n = F.lower(name)
    temp = n.contains("temp")
    named = (F.when(temp & n.contains("max"), "temp_max").when(temp & n.contains("min"), "temp_min")
             .when(temp & (n.contains("mean") | n.contains("avg")), "temp_mean").when(n.contains("precip") & n.contains("mm"), "precip_mm"))
    return F.when(~n.contains("flag"), named)


def _station_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dated lines in range, with where the file keeps metrics and values if it has a line per measure."""
    line = F.col("line")
    rows = with_header(read_lines(spark, folder), line.contains(",") & (line.contains("Date") | line.contains("DATE")))
    title = lambda known: position("names", lambda n: F.lower(F.trim(n)).isin(*known))
    rows = rows.select("*", position("names", lambda n: F.lower(n).contains("date")).alias("date_at"), title(METRIC_HEADERS).alias("metric_at"),
                       title(VALUE_HEADERS).alias("value_at"), F.regexp_extract("file_name", r"^(\d+)", 1).try_cast("long").alias("station_id"))
    rows = rows.withColumn("date", parse_iso_date(F.get("values", F.col("date_at"))))
    return rows.where(F.col("station_id").isNotNull() & F.col("date").between(F.lit(WEATHER_START).cast("date"), F.lit(WEATHER_END).cast("date")))


def drop_empty_columns(columns: DataFrame) -> DataFrame:
    """Of each file's ``columns`` (file_name, at, measure, value per line), those with a value somewhere in that file."""
    return columns.groupBy("file_name", "measure", "at").agg(F.max(F.trim("value") != "").alias("filled")).where("filled").drop("filled")


def first_columns(columns: DataFrame) -> DataFrame:
    """Per file, the place of the first column for every measure: a map from measure to place."""
    first = drop_empty_columns(columns).groupBy("file_name", "measure").agg(F.min("at").alias("at"))
    return first.groupBy("file_name").agg(F.map_from_entries(F.collect_list(F.struct("measure", "at"))).alias("found"))


def _daily_from_columns(rows: DataFrame) -> DataFrame:
    """Files with a column per measure; the first line of a date wins."""
    named = F.transform("names", lambda n, i: F.struct(i.alias("at"), measure_of(n).alias("measure"), F.get("values", i).alias("value")))
    columns = rows.select("file_name", F.inline(F.filter(named, lambda c: c["measure"].isNotNull())))
    typed = [parse_amount(F.get("values", F.col("found")[m])).alias(m) for m in WEATHER_MEASURES]
    first = rows.join(first_columns(columns), "file_name", "left").groupBy("station_id", "date").agg(
        F.min_by(F.struct(*typed), F.struct("file_name", "place")).alias("day"))
    return first.select("station_id", "date", "day.*")


def pivot_measures(readings: DataFrame) -> DataFrame:
    """One row per station and date from a row per reading (``measure``, ``value``); readings of a day are averaged."""
    return readings.groupBy("station_id", "date").pivot("measure", list(WEATHER_MEASURES)).agg(F.avg("value"))


def _daily_from_metrics(rows: DataFrame) -> DataFrame:
    """Files with a line per date and measure. Of several metrics for one measure, the first in the file counts."""
    metric, value = F.get("values", F.col("metric_at")), F.get("values", F.col("value_at"))
    readings = rows.select("file_name", "station_id", "date", "place", metric.alias("metric"), measure_of(metric).alias("measure"), value.alias("value"))
    metrics = readings.where("measure is not null").groupBy("file_name", "measure", "metric").agg(
        F.min("place").alias("seen"), F.max(F.trim("value") != "").alias("filled"))
    chosen = metrics.where("filled").groupBy("file_name", "measure").agg(F.min_by("metric", "seen").alias("chosen"))
    readings = readings.join(chosen, ["file_name", "measure"], "left")
    return pivot_measures(readings.select("station_id", "date", F.when(F.col("metric") == F.col("chosen"), F.col("measure")).alias("measure"),
                                          parse_amount("value").alias("value")))


def read_station_exports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All exports in ``folder`` as one typed row per station and date, and the files that gave no rows, with the reason.

    Files are named by station id. The header is the first line with a comma and 'Date' or 'DATE'. Columns are found by
    name, in any order; one that is empty throughout a file is passed over for the next that fits.
    """
    rows = materialize(_station_rows(spark, folder), "station-lines")
    by_metric = F.col("metric_at").isNotNull() & F.col("value_at").isNotNull()
    daily = _daily_from_columns(rows.where(~by_metric)).unionByName(_daily_from_metrics(rows.where(by_metric)))
    has_header = with_header(read_lines(spark, folder), F.col("line").rlike("Date|DATE") & F.col("line").contains(",")).select("file_name").distinct()
    missed = (file_names(spark, folder).join(rows.select("file_name").distinct(), "file_name", "left_anti")
              .join(has_header.withColumn("headed", F.lit(True)), "file_name", "left")
              .select("file_name", F.when(F.col("headed"), "no dated line in range").otherwise("no header with lines after it").alias("reason")))
    return daily.select("station_id", "date", *WEATHER_MEASURES), missed
