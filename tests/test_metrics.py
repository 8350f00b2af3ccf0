"""Forecast metrics and reports against pandas on a small built prediction table."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd

from shiftcast.operators import metrics, rolling


def _preds(spark):
    rng = random.Random(3)
    rows = []
    for loc in (1, 2, 3, 4):
        for i in range(23):  # 2024-04-29 is a Monday: three full weeks and a two-day partial one
            d = dt.date(2024, 4, 29) + dt.timedelta(days=i)
            y = round(rng.uniform(0, 50), 2)
            rows.append(("val" if i % 3 else "test", loc, d, y, round(y + rng.uniform(-10, 10), 2)))
    pdf = pd.DataFrame(rows, columns=["split", "location_id", "date", "daily_tips", "pred"])
    return spark.createDataFrame(pdf), pdf


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


def test_daily_metrics_and_loss(spark):
    sdf, pdf = _preds(spark)
    got = {r["split"]: r for r in metrics.daily_metrics(sdf).collect()}
    loss = {r["split"]: r for r in metrics.asymmetric_loss(sdf).collect()}
    for split, g in pdf.groupby("split"):
        d = g.pred - g.daily_tips
        w = np.where(d < 0, 1.5, 1.0)
        assert got[split]["n"] == len(g)
        assert _close(got[split]["MAE_daily"], d.abs().mean())
        assert _close(got[split]["RMSE_daily"], math.sqrt((d * d).mean()))
        assert _close(got[split]["aMAE_daily"], (d.abs() * w).mean())
        assert _close(got[split]["bias"], d.mean())
        assert _close(got[split]["underpred_pct"], 100.0 * (g.pred < g.daily_tips).mean())
        smooth = np.where(d.abs() < 5.0, 0.5 * d * d / 5.0, d.abs() - 2.5)
        assert _close(loss[split]["loss"], (smooth * w).mean())


def test_weekly_rollup_metrics_and_location_report(spark):
    sdf, pdf = _preds(spark)
    weekly = metrics.weekly_rollup(sdf, by=())
    pdf["week"] = pdf.date.map(lambda d: d - dt.timedelta(days=d.weekday()))
    want = pdf.groupby(["location_id", "week"]).agg(
        true_weekly=("daily_tips", "sum"), pred_weekly=("pred", "sum"), n_days=("daily_tips", "count"),
        true_avg=("daily_tips", "mean"), pred_avg=("pred", "mean")).reset_index()
    got = {(r.location_id, r.week): r for r in weekly.collect()}
    assert len(got) == len(want) == 16
    for r in want.itertuples():
        g = got[(r.location_id, r.week)]
        assert _close(g.true_weekly, r.true_weekly) and _close(g.pred_weekly, r.pred_weekly)
        assert g.n_days == r.n_days and g.is_partial_week == (r.n_days < 5)
    full = want[want.n_days >= 5]
    wm = metrics.weekly_metrics(weekly.withColumn("split", weekly.location_id * 0)).first()
    assert wm.n_total_weeks == 16 and wm.n_partial_weeks == 4
    assert _close(wm.MAE_weekly_sum, (full.true_weekly - full.pred_weekly).abs().mean())
    assert _close(wm.MAE_weekly_avg, (full.true_avg - full.pred_avg).abs().mean())
    perf = {r.location_id: r for r in metrics.location_performance(weekly).collect()}
    for loc, g in want.groupby("location_id"):
        mae = (g.true_avg - g.pred_avg).abs().mean()
        assert _close(perf[loc].mae_avg_per_day, mae)
        assert _close(perf[loc].rel_mae_avg_day, mae / (g.true_avg.mean() + 1e-8))
        assert _close(perf[loc].partial_ratio, (g.n_days < 5).mean())


def test_top_k_breaks_ties_by_smaller_id(spark):
    df = spark.createDataFrame([(5, 1.0), (3, 2.0), (4, 2.0), (1, None), (2, 0.5)], "location_id bigint, m double")
    worst = [(r["rank"], r.location_id) for r in metrics.top_k(df, "m", 3, True).orderBy("rank").collect()]
    best = [(r["rank"], r.location_id) for r in metrics.top_k(df, "m", 2, False).orderBy("rank").collect()]
    assert worst == [(1, 3), (2, 4), (3, 5)]
    assert best == [(1, 2), (2, 5)]


def test_residual_summary_pools_both_residuals(spark):
    sdf, _ = _preds(spark)
    weekly = metrics.weekly_rollup(sdf, by=()).toPandas()
    pairs = metrics.residual_pairs(spark.createDataFrame(weekly))
    got = {r.location_id: r for r in metrics.residual_summary(pairs).collect()}
    for loc, g in weekly.groupby("location_id"):
        r = pd.concat([g.true_weekly - g.pred_weekly, g.true_avg_per_day - g.pred_avg_per_day])
        assert got[loc].n == len(r)
        assert _close(got[loc].mean_resid, r.mean()) and _close(got[loc].median_resid, r.median())
        assert _close(got[loc].std_resid, r.std(ddof=1)) and _close(got[loc].mae_resid, r.abs().mean())


def test_ewma_follows_the_recursion(spark):
    rng = random.Random(11)
    ys = [None if rng.random() < 0.1 else rng.uniform(0, 100) for _ in range(300)]
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), y) for i, y in enumerate(ys)]
    df = spark.createDataFrame(rows, "location_id bigint, date date, daily_tips double")
    got = [r.ewma_03 for r in rolling.ewma(df).orderBy("date").collect()]
    e, want = None, []
    for y in ys:
        want.append(e)
        if y is not None:
            e = y if e is None else 0.7 * e + 0.3 * y
    assert all(_close(a, b) for a, b in zip(got, want))
