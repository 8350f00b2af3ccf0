"""Incrementally maintained daily totals: merge each write date's ledger records in date order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiftcast.operators import ledger
from shiftcast.session import scratch_path
from shiftcast.sources.ledgers import read_ledgers, stack_records
from shiftcast.streaming.upsert import totals_with_revisions, upsert_increments

UPSERT_COLUMNS = ["location_id", "day", "total_sales", "total_tips", "n_sales_records", "n_tip_records",
                  "last_record_at", "n_revisions"]


def upsert_daily_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply every pending created-date increment to the totals table under ``work_dir``.

    ``work_dir`` holds the table, the staged increments and the applied log; a
    new folder under the checkpoint root when not given. Calling again with the
    same folder resumes after the last applied increment.
    """
    work_dir = work_dir or scratch_path(spark, "daily-totals-upsert")
    lg = read_ledgers(spark, tables_dir)
    # A repeated record id is one record; copies are whole-row repeats.
    records = stack_records(lg.sales, lg.tips).dropDuplicates(["ledger", "record_id"])
    table = os.path.join(work_dir, "totals")
    upsert_increments(spark, records, ledger.eligible_shifts(lg.shifts), table, work_dir)
    return totals_with_revisions(spark, table).select(*UPSERT_COLUMNS)
