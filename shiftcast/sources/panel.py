"""The landed daily panel export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions import parse_amount, parse_iso_date
from shiftcast.operators.ledger import dealt, tasks_for
from shiftcast.operators.ordering import first_per_key
from shiftcast.session import materialize
from shiftcast.sources.tables import normalize_headers, read_table, require_columns

# How the panel is written as CSV: texts keep their white space, and quotes are doubled.
PANEL_CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "nullValue": "", "dateFormat": "yyyy-MM-dd"}
PANEL_MISSING_TEXT = "Missing Data"  # stands for an absent amount
PANEL_AMOUNTS = ("daily_sales", "daily_tips")
PANEL_REQUIRED = ("date", "location_id", "city_id", "daily_sales", "daily_tips")


def typed_panel(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Typed panel rows, one per (location_id, date); the first file line wins.

    Dates are trimmed ``yyyy-MM-dd`` text (invalid rows are dropped); amounts
    are parsed leniently, with missing markers and junk as null. ``tasks`` is the
    number from ``tasks_for`` for the rows; a task sorts its rows to find the first.
    """
    raw = require_columns(normalize_headers(raw), PANEL_REQUIRED, "panel export")
    typed = (raw
             .withColumn("date", parse_iso_date("date"))
             .filter(F.col("date").isNotNull())
             .withColumn("daily_sales", parse_amount("daily_sales"))
             .withColumn("daily_tips", parse_amount("daily_tips")))
    order = ["line_no"] if "line_no" in typed.columns else []
    deduped = first_per_key(dealt(typed, tasks, "location_id", "date"), ["location_id", "date"], order)
    cols = ["date", "location_id", "location_name", "location_nickname", "location_city", "city_id",
            "province_state", "daily_sales", "daily_tips"]
    return deduped.select(*[c for c in cols if c in deduped.columns])


def read_panel_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the landed panel table into typed rows; fails when a required column is absent."""
    raw = read_table(spark, tables_dir, "panel_export")
    return typed_panel(raw, tasks_for(raw))


def read_panel_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The panel as the panel export writes it, with exact amounts, and the records that don't fit the header.

    Texts come back as written, white space and line breaks included; empty ones are null. The missing-value text stands
    for null in amounts alone. Malformed records are returned as ``record``.
    """
    reader = spark.read.options(**PANEL_CSV_FORMAT, multiLine=True)
    names = require_columns(reader.csv(folder), PANEL_REQUIRED, "panel export").columns
    schema = ", ".join(f"`{n}` string" for n in [*names, "_record"])
    raw = materialize(reader.options(columnNameOfCorruptRecord="_record").schema(schema).csv(folder), "panel-csv")
    types = {"date": "date", "location_id": "long", "city_id": "long"} | dict.fromkeys(PANEL_AMOUNTS, "decimal(28,2)")
    amounts = {c: F.when(F.col(c) != PANEL_MISSING_TEXT, F.col(c)) for c in PANEL_AMOUNTS}
    panel = raw.where("_record is null").withColumns(amounts).select(*(F.col(c).cast(types.get(c, "string")).alias(c) for c in names))
    return panel, raw.where("_record is not null").select(F.col("_record").alias("record"))
