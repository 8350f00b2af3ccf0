"""Splits, the scaler and the sketch estimates: exact laws and error bounds."""

import datetime as dt
import math
import os

import numpy as np

from pyspark.sql import functions as F

from shiftcast.operators import ledger, split
from shiftcast.plans import approx, landed
from shiftcast.sources.ledgers import read_ledgers
from tests.conftest import data_root


def _frame(spark, sizes):
    rows = [(loc, dt.date(2024, 1, 1) + dt.timedelta(days=i)) for loc, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "location_id bigint, date date")


def test_random_split_sizes_and_stability(spark):
    sizes = {1: 6, 2: 7, 3: 20, 4: 489}
    df = _frame(spark, sizes)
    a = split.split_random(df)
    b = split.split_random(df.repartition(7).orderBy(F.rand(5)))
    counts = {(r.location_id, r.split): r["count"] for r in a.groupBy("location_id", "split").count().collect()}
    for loc, n in sizes.items():
        k = math.floor(0.15 * n)
        assert counts.get((loc, "test"), 0) == k and counts.get((loc, "val"), 0) == k
        assert counts.get((loc, "train"), 0) == n - 2 * k
    assert a.exceptAll(b).count() == 0
    assert split.split_random(df, seed=7).exceptAll(a).count() > 0


def test_time_split_takes_latest_rows_for_test(spark):
    df = _frame(spark, {1: 20})
    rows = sorted((r.date, r.split) for r in split.split_by_time(df).collect())
    assert [s for _, s in rows] == ["train"] * 14 + ["val"] * 3 + ["test"] * 3


def test_location_quantiles_within_rank_bound(spark):
    tables = os.path.join(data_root(), "sf0.01")
    got = approx.approx_location_tip_quantiles(spark, tables).toPandas().set_index("location_id")
    exact = landed.panel(spark, tables).filter(F.col("daily_tips").isNotNull()).select(
        "location_id", "daily_tips").toPandas()
    assert set(got.index) == set(exact.location_id)
    for loc, g in exact.groupby("location_id"):
        v = np.sort(g.daily_tips.to_numpy())
        n = len(v)
        assert got.loc[loc, "n_days"] == n
        tol = max(1.0, 0.01 * n)
        for p, col in ((0.1, "tips_p10"), (0.5, "tips_p50"), (0.9, "tips_p90")):
            x = got.loc[loc, col]
            lo, hi = np.searchsorted(v, x, "left") + 1, np.searchsorted(v, x, "right")
            assert hi >= lo, (loc, col)  # x is one of the location's values
            target = p * n
            assert lo - tol <= target + 1 and hi + tol >= target, (loc, col, lo, hi, target)


def test_daily_active_locations_within_error(spark):
    tables = os.path.join(data_root(), "sf0.01")
    got = {r.day: r for r in approx.approx_daily_active_locations(spark, tables).collect()}
    shifts_ok = ledger.eligible_shifts(read_ledgers(spark, tables).shifts)
    exact = {r.day: r for r in shifts_ok.groupBy("day").agg(
        F.count("*").alias("n"), F.countDistinct("location_id").alias("d")).collect()}
    assert set(got) == set(exact)
    for day, e in exact.items():
        g = got[day]
        assert g.n_shifts == e.n
        bound = 1 if e.d < 20 else 0.05 * e.d
        assert abs(g.active_locations_approx - e.d) <= bound
