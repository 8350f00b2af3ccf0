"""Batch upserts of daily ledger increments, applied in date order and resumable.

An increment is the set of new ledger rows written on one UTC date. All new
increments' per-day deltas are computed in one job into a staged table
sorted by increment; they are then merged in date order, a run of
consecutive increments per merge job (per-key increment marks make that equal
to merging them one by one). A small log records the last increment applied,
so a re-run after a stop resumes there, and re-applying an increment changes
nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.streaming.merge import finish_last_merge, increments_by_created_day, merge_deltas, read_totals, record_deltas, table_exists

LOG_SCHEMA = "last_increment bigint"
# Increments are numbered by write date, with room for later additions to a date.
STAGINGS_PER_DATE = 100_000


def _last_applied(spark: SparkSession, log_path: str) -> int:
    if not table_exists(spark, log_path):
        return -1
    row = spark.read.schema(LOG_SCHEMA).parquet(log_path).agg(F.max("last_increment")).first()
    return -1 if row[0] is None else int(row[0])


def _stagings(spark: SparkSession, work_dir: str) -> list[str]:
    """Folders of the finished stagings, oldest first."""
    found = []
    while table_exists(spark, os.path.join(path := os.path.join(work_dir, f"increments-{len(found):06d}"), "deltas", "_SUCCESS")):
        found.append(path)
    return found


def stage_increments(records: DataFrame, shifts_ok: DataFrame, work_dir: str) -> str | None:
    """Write the deltas of records that no earlier staging holds; return their folder, or None without new records.

    Only write dates from the last staged one on are read. That date may have been staged before it was over, so its
    record ids are kept and what came later goes into a further increment of the same date.
    """
    spark = records.sparkSession
    earlier = _stagings(spark, work_dir)
    records = records.withColumn("_date", increments_by_created_day(records))
    if earlier:
        ids = spark.read.parquet(*(os.path.join(p, "ids") for p in earlier))
        last = ids.agg(F.max("_date")).first()[0]
        records = records.where(F.col("_date") >= last).join(ids.where(F.col("_date") == last), ["ledger", "record_id"], "left_anti")
    newest = records.agg(F.max("_date")).first()[0]
    if newest is None:
        return None
    path = os.path.join(work_dir, f"increments-{len(earlier):06d}")
    records.where(F.col("_date") == newest).select("ledger", "record_id", "_date").write.mode("overwrite").parquet(os.path.join(path, "ids"))
    deltas = record_deltas(records, shifts_ok, F.col("_date").cast("long") * STAGINGS_PER_DATE + len(earlier) % STAGINGS_PER_DATE)
    # Range-partitioned and sorted on (increment, location_id): each merge's increment
    # filter skips files by their min/max statistics, and a heavy day still splits by location.
    (deltas.repartitionByRange("increment", "location_id").sortWithinPartitions("increment", "location_id")
     .write.mode("overwrite").parquet(os.path.join(path, "deltas")))
    return path


def upsert_increments(spark: SparkSession, records: DataFrame, shifts_ok: DataFrame, table_path: str,
                      work_dir: str, increments_per_merge: int = 92, stop_after: int | None = None) -> int:
    """Merge all pending increments of ``records`` (each record id once) into the table.

    First those that an earlier call staged but did not merge, then records that are new since. Returns the last
    applied increment. ``stop_after`` stops once that many merges ran, leaving the rest for a later call.
    """
    log_path, staging = os.path.join(work_dir, "applied"), os.path.join(work_dir, "staging")
    finish_last_merge(spark, table_path, staging)
    last, merges = _last_applied(spark, log_path), 0
    path = next(iter(_stagings(spark, work_dir)[-1:]), None) or stage_increments(records, shifts_ok, work_dir)
    while path:
        deltas = spark.read.parquet(os.path.join(path, "deltas"))
        # One row per UTC write date: a few hundred per year, whatever the data size.
        pending = sorted(r[0] for r in deltas.filter(F.col("increment") > last).select("increment").distinct().collect())
        for start in range(0, len(pending), increments_per_merge):
            chunk = pending[start:start + increments_per_merge]
            merge_deltas(spark, table_path, deltas.filter(F.col("increment").between(chunk[0], chunk[-1])), staging, STAGINGS_PER_DATE)
            last, merges = chunk[-1], merges + 1
            spark.createDataFrame([(last,)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
            if stop_after is not None and merges >= stop_after:
                return last
        path = stage_increments(records, shifts_ok, work_dir)
    return last


def totals_with_revisions(spark: SparkSession, table_path: str) -> DataFrame:
    return read_totals(spark, table_path).drop("last_increment")
