"""Bias reports on small invented errors, and the laws that hold on real tables."""

import datetime as dt

import pytest

from shiftcast.operators import features, ledger
from shiftcast.plans import bias

MONDAY = dt.date(2024, 5, 6)


def _errors(spark):
    rows = [(1, week, day, 10.0, day < 2, error) for week, error in ((0, 1.0), (1, 3.0), (3, 7.0)) for day in range(6)]
    rows += [(2, 0, 0, 20.0, False, -4.0)]
    return spark.createDataFrame(
        [(i, MONDAY + dt.timedelta(7 * w + d), tips, is_open, MONDAY + dt.timedelta(7 * w), e) for i, w, d, tips, is_open, e in rows],
        "location_id long, date date, daily_tips double, is_open boolean, week date, error double")


def test_bias_and_its_trend(spark):
    got = {(r.location_id, (r.week - MONDAY).days // 7): r for r in bias.location_bias(_errors(spark)).collect()}
    assert [got[1, w].bias_weekly for w in (0, 1, 3)] == [6.0, 18.0, 42.0]
    assert got[1, 3].bias_trend == pytest.approx(2.0) and not got[1, 0].is_partial_week
    assert got[2, 0].bias_trend is None and got[2, 0].is_partial_week


def test_errors_by_open_days(spark):
    got = {r.days_open: r for r in bias.error_by_open_days(_errors(spark)).collect()}
    assert (got[2].n_weeks, got[2].n_days, got[2].mean_tips_open_days) == (3, 18, 10.0)
    assert got[2].mae_open_days == pytest.approx(11 / 3) and got[2].rel_mae_open_days == pytest.approx(11 / 30)
    assert got[0].mae_all_days == 4.0 and got[0].mae_open_days is None


def test_reports_agree_on_the_panel(spark, sf_small):
    weeks = bias.weekly_location_bias(spark, sf_small).collect()
    profile = bias.open_day_error_profile(spark, sf_small).collect()
    assert sum(r.n_days for r in weeks) == sum(r.n_days for r in profile) > 0


def test_linked_location_without_totals_and_empty_ledgers(spark):
    linked = spark.createDataFrame([(1, 9)], "id long, event_location_id long")
    totals = spark.createDataFrame([], "location_id long, day date, total_sales decimal(28,2), total_tips decimal(28,2)")
    row = ledger.event_netting_impact(totals, linked).collect()
    assert [tuple(r) for r in row] == [(1, 9, 0, 0, 0, 0, 0)]
    records = spark.createDataFrame([], "ledger string, record_id long, shift_id long, amount decimal(18,2), created_at timestamp")
    shifts = spark.createDataFrame([], "shift_id long, location_id long, business_date timestamp")
    report = ledger.ledger_quality_report(records, shifts, shifts.select("shift_id")).collect()
    assert len(report) == 12 and {(r.n, r.share) for r in report} == {(0, None)}


def test_profile_of_an_empty_frame(spark):
    frame = spark.createDataFrame([], ", ".join(f"{c} double" for c in features.FEATURE_COLUMNS))
    assert {r.pct_zero for r in features.feature_profile(frame).collect()} == {None}
