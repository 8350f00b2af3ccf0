"""Writers for job outputs: tables, the panel CSV export, per-city weather and metrics.

Every writer is a distributed Spark write to a folder (one file per task, or
per partition value), never a single file assembled on the driver. Writers
refuse an existing folder rather than replace what is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.functions import city_slug
from shiftcast.sources.panel import PANEL_AMOUNTS, PANEL_CSV_FORMAT, PANEL_MISSING_TEXT

# Readers can't split a file whose texts may hold line breaks, so the export's files stay small.
PANEL_RECORDS_PER_FILE = 250_000


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: tuple[str, ...] = ()) -> None:
    """Any tabular output as Parquet (typed), JSON or CSV with a header, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def write_panel_export(panel: DataFrame, path: str) -> None:
    """The dense panel as CSV, missing amounts written as the panel's missing-value text."""
    amounts = {c: F.coalesce(F.col(c).cast("string"), F.lit(PANEL_MISSING_TEXT)) for c in PANEL_AMOUNTS}
    (panel.withColumns(amounts).write.mode("errorifexists").options(**PANEL_CSV_FORMAT, maxRecordsPerFile=PANEL_RECORDS_PER_FILE)
     .csv(path))


def write_city_weather(weather_df: DataFrame, path: str, city_col: str = "city") -> None:
    """One folder of daily weather per city, named by the city's slug."""
    (weather_df.withColumn("city_slug", city_slug(city_col))
     .repartition("city_slug")
     .write.mode("errorifexists").partitionBy("city_slug").option("header", True).csv(path))


def write_metrics(daily: DataFrame, weekly: DataFrame, path: str) -> None:
    """Daily and weekly metrics per split in one JSON table, tagged by ``level``."""
    stacked = daily.withColumn("level", F.lit("daily")).unionByName(
        weekly.withColumn("level", F.lit("weekly")), allowMissingColumns=True)
    stacked.coalesce(1).write.mode("errorifexists").json(path)
