"""Incremental daily totals: the stream and the batch upserts against totals computed by hand."""

import datetime as dt
import decimal
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from shiftcast.streaming import ledger_stream, merge, upsert
from shiftcast.streaming.merge import merge_deltas, record_deltas

D = decimal.Decimal
SHIFTS = [(1, 100, dt.date(2024, 5, 1)), (2, 100, dt.date(2024, 5, 2)), (3, 200, dt.date(2024, 5, 1)),
          (4, 200, dt.date(2024, 5, 3))]


def ts(day, hour=20):
    return dt.datetime(2024, 5, day, hour, 0, 0)


# (ledger, record_id, shift_id, amount, created_at); written in two landings.
FIRST = [("sales", 1, 1, D("100.00"), ts(1)), ("tips", 1, 1, D("12.50"), ts(1)),
         ("sales", 1, 1, D("100.00"), ts(1)),                       # exact repeat in the same batch
         ("sales", 2, 3, D("80.00"), ts(1, 22)), ("tips", 2, 3, None, ts(2)),
         ("sales", 3, 99, D("5.00"), ts(2)),                        # shift missing: not counted
         ("sales", 4, 2, D("-10.00"), ts(2, 23))]
SECOND = [("tips", 1, 1, D("12.50"), ts(1)),                        # repeat of a record seen before the restart
          ("tips", 3, 2, D("7.25"), ts(3)), ("sales", 5, 4, D("60.00"), ts(3)),
          ("sales", 6, 1, D("1.00"), ts(28))]                       # 27 days late


def expected(records):
    """Totals by hand: each (ledger, record_id) once, joined to the shifts, summed per location and day."""
    seen, out = {}, {}
    shifts = {s: (loc, day) for s, loc, day in SHIFTS}
    for r in records:
        seen.setdefault((r[0], r[1]), r)
    for ledger, _, shift, amount, created in seen.values():
        if shift not in shifts:
            continue
        key = shifts[shift]
        row = out.setdefault(key, {"sales": None, "tips": None, "n_sales": 0, "n_tips": 0, "last": None,
                                   "dates": set()})
        if amount is not None:
            row[ledger] = (row[ledger] or 0) + amount
        row["n_" + ledger] += 1
        row["last"] = created if row["last"] is None else max(row["last"], created)
        row["dates"].add(created.date())
    return out


def _records(spark, rows):
    return spark.createDataFrame(rows, ledger_stream.RECORD_SCHEMA)


def _shifts(spark):
    return spark.createDataFrame(SHIFTS, "shift_id bigint, location_id bigint, day date")


def _as_dict(df):
    return {(r.location_id, r.day): r for r in df.collect()}


def _check_totals(got, want):
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert (g.total_sales, g.total_tips) == (w["sales"], w["tips"]), key
        assert (g.n_sales_records, g.n_tip_records) == (w["n_sales"], w["n_tips"]), key


def test_stream_counts_each_record_once_across_a_restart(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = (os.path.join(run, d) for d in ("landing", "table", "ckpt"))
    shifts = _shifts(spark)
    for rows in (FIRST, SECOND):
        _records(spark, rows).coalesce(2).write.mode("append").parquet(landing)
        q = ledger_stream.start_daily_totals_stream(
            ledger_stream.read_landed_records(spark, landing, files_per_trigger=1), shifts, table, ckpt)
        q.awaitTermination()
    got = _as_dict(ledger_stream.daily_totals(spark, table))
    _check_totals(got, expected(FIRST + SECOND))
    # A restart with nothing new landed changes nothing.
    q = ledger_stream.start_daily_totals_stream(
        ledger_stream.read_landed_records(spark, landing), shifts, table, ckpt)
    q.awaitTermination()
    assert _as_dict(ledger_stream.daily_totals(spark, table)) == got


def test_upserts_resume_and_replays_change_nothing(spark):
    work = tempfile.mkdtemp(prefix="upsert-")
    table = os.path.join(work, "table")
    records = _records(spark, FIRST + SECOND).dropDuplicates(["ledger", "record_id"])
    shifts = _shifts(spark)
    # One increment per merge, stopping after two: the rest is applied by the next call.
    upsert.upsert_increments(spark, records, shifts, table, work, increments_per_merge=1, stop_after=2)
    partial = _as_dict(upsert.totals_with_revisions(spark, table))
    assert partial and set(partial) != set(expected(FIRST + SECOND))
    upsert.upsert_increments(spark, records, shifts, table, work, increments_per_merge=1)
    got = _as_dict(upsert.totals_with_revisions(spark, table))
    want = expected(FIRST + SECOND)
    _check_totals(got, want)
    for key, w in want.items():
        assert got[key].last_record_at == w["last"]
        assert got[key].n_revisions == len(w["dates"])
    # Re-applying every increment is a no-op.
    deltas = record_deltas(records, shifts, F.unix_date(F.to_date("created_at")))
    merge_deltas(spark, table, deltas, os.path.join(work, "again"))
    assert _as_dict(upsert.totals_with_revisions(spark, table)) == got


def test_a_second_upsert_takes_new_late_and_same_date_records(spark):
    work = tempfile.mkdtemp(prefix="upsert-")
    table, shifts = os.path.join(work, "table"), _shifts(spark)
    more = SECOND + [("tips", 8, 4, D("3.00"), ts(2, 23)), ("sales", 9, 2, D("4.00"), ts(2, 23))]  # written on a staged date
    for rows in (FIRST, FIRST + more, FIRST + more):
        upsert.upsert_increments(spark, _records(spark, rows).dropDuplicates(["ledger", "record_id"]), shifts, table, work)
        got, want = _as_dict(upsert.totals_with_revisions(spark, table)), expected(rows)
        _check_totals(got, want)
        assert {k: g.n_revisions for k, g in got.items()} == {k: len(w["dates"]) for k, w in want.items()}


def test_a_merge_cut_short_is_finished_by_the_next(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="upsert-")
    table, shifts = os.path.join(work, "table"), _shifts(spark)
    records = lambda rows: _records(spark, rows).dropDuplicates(["ledger", "record_id"])

    def crash(*args):
        raise RuntimeError("crash between staging and publishing")

    upsert.upsert_increments(spark, records(FIRST), shifts, table, work)
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(merge, "_publish", crash)
        upsert.upsert_increments(spark, records(FIRST + SECOND), shifts, table, work)
    shutil.rmtree(os.path.join(table, "day=2024-05-01"))  # made by this test: as if replaced only by half
    upsert.upsert_increments(spark, records(FIRST + SECOND), shifts, table, work)
    _check_totals(_as_dict(upsert.totals_with_revisions(spark, table)), expected(FIRST + SECOND))
