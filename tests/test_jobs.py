"""Jobs write their side outputs into a fresh run folder and return the flow's result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shiftcast.operators import ledger
from shiftcast.plans import jobs
from shiftcast.session import OUTPUT_DIR_CONF
from tests.conftest import data_root


@pytest.fixture()
def out_root(spark):
    root = tempfile.mkdtemp(prefix="jobs-")
    spark.conf.set(OUTPUT_DIR_CONF, root)
    yield root
    spark.conf.unset(OUTPUT_DIR_CONF)


def _run_dirs(root, job):
    return sorted(d for d in os.listdir(root) if d.startswith(job + "-"))


def test_extract_panel_outputs(spark, out_root):
    tables = os.path.join(data_root(), "odd")
    panel = jobs.extract_daily_panel(spark, tables)
    (run,) = _run_dirs(out_root, "extract_daily_panel")
    folder = os.path.join(out_root, run)
    assert {"panel_parquet", "panel_by_date", "panel_csv", "location_dimension", "city_dictionary"} <= set(
        os.listdir(folder))
    assert any(d.startswith("date=") for d in os.listdir(os.path.join(folder, "panel_by_date")))
    csv_text = "".join(open(os.path.join(folder, "panel_csv", f)).read()
                       for f in os.listdir(os.path.join(folder, "panel_csv")) if f.endswith(".csv"))
    n_missing = panel.filter("daily_sales IS NULL OR daily_tips IS NULL").count()
    assert ("Missing Data" in csv_text) == (n_missing > 0)
    back = spark.read.parquet(os.path.join(folder, "panel_by_date"))
    assert back.count() == panel.count()
    # A second run lands in a new folder; the first stays as it was.
    jobs.extract_daily_panel(spark, tables)
    assert len(_run_dirs(out_root, "extract_daily_panel")) == 2


def test_station_report_order_and_city_folders(spark, out_root):
    tables = os.path.join(data_root(), "sf0.01")
    report = jobs.station_report(spark, tables)
    (run,) = _run_dirs(out_root, "station_report")
    folder = os.path.join(out_root, run)
    rows = spark.read.parquet(os.path.join(folder, "station_report")).collect()
    keys = [(r.ok, -r.n_days) for r in rows]
    assert keys == sorted(keys)
    ok_slugs = {r.path[len("weather_"):-len(".csv")] for r in rows if r.ok}
    folders = {d.split("=", 1)[1] for d in os.listdir(os.path.join(folder, "city_weather_files"))
               if d.startswith("city_slug=")}
    assert folders == ok_slugs
    assert report.count() == len(rows)
    assert os.path.isdir(os.path.join(folder, "city_stations"))


def test_dedupe_quarantines_orphans(spark, out_root):
    tables = os.path.join(data_root(), "odd")
    clean = jobs.dedupe_ledger_records(spark, tables)
    (run,) = _run_dirs(out_root, "dedupe_ledger_records")
    quarantine = spark.read.parquet(os.path.join(out_root, run, "quarantine"))
    assert quarantine.filter("reason = 'shift_id not in shifts'").count() == quarantine.count()
    assert clean.join(quarantine, ["ledger", "record_id"], "inner").count() == 0


def test_larger_ledgers_are_deduped_in_more_tasks(spark):
    """The number of records in a task stays bounded, and copies still count once."""
    records = spark.range(2000).select(F.lit("sales").alias("ledger"), (F.col("id") % 1000).alias("record_id"),
                                       (F.col("id") % 1000 % 500).alias("shift_id"), F.lit(1).cast("decimal(18,2)").alias("amount"))
    shifts = spark.range(400).select(F.col("id").alias("shift_id"), F.lit(7).alias("location_id"), F.lit("2025-01-01").cast("date").alias("day"))
    counted = ledger.counted_records(records, shifts, records_per_task=100)
    assert counted.rdd.getNumPartitions() >= 20
    assert counted.count() == counted.select("record_id").distinct().count() == 800


def test_larger_ledgers_are_totalled_and_netted_in_more_tasks(spark):
    """The number of location-days in a task stays bounded, and the amounts are those of small ledgers."""
    records = spark.range(2000).select(F.lit("sales").alias("ledger"), F.col("id").alias("record_id"), (F.col("id") % 500).alias("shift_id"),
                                       F.col("id").cast("decimal(18,2)").alias("amount"))
    shifts = spark.range(500).select(F.col("id").alias("shift_id"), (F.col("id") % 50).alias("location_id"),
                                     F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") / 100).cast("int")).alias("day"))
    linked = spark.range(25).select("id", (F.col("id") + 25).alias("event_location_id"))
    tasks = ledger.tasks_for(records, records_per_task=100)
    assert tasks >= 20 and ledger.tasks_for(records) is None
    totals = ledger.daily_ledger_totals(records, shifts, tasks)
    netted = ledger.net_event_amounts(totals, linked, tasks)
    assert totals.rdd.getNumPartitions() == netted.rdd.getNumPartitions() == tasks
    small = ledger.net_event_amounts(ledger.daily_ledger_totals(records, shifts), linked)
    assert netted.schema == small.schema and sorted(netted.collect()) == sorted(small.collect())


def test_days_of_larger_ledgers_are_found_in_more_tasks(spark):
    """The number of shift ids in a task stays bounded, and the days are those of small ledgers."""
    records = spark.range(2000).select(F.when(F.col("id") % 2 == 0, "sales").otherwise("tips").alias("ledger"), F.col("id").alias("shift_id"))
    shifts = spark.range(2000).select(F.col("id").alias("shift_id"), F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 10).cast("int")).alias("day"))
    group = "days"
    spark.sparkContext.setJobGroup(group, group)
    days = ledger.sales_day_spine(records, shifts, tasks=23).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    assert 23 in [s.numTasks for s in stages if s]
    assert len(days) == 5 and sorted(days) == sorted(ledger.sales_day_spine(records, shifts).collect())
