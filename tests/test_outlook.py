"""Forecasts ahead, feature drift and point-in-time means against plain computations."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftcast.operators import drift, impute, ledger, metrics
from shiftcast.plans import landed, outlook
from shiftcast.sources.ledgers import read_ledgers, stack_records
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coming_weeks(spark, scale):
    panel = landed.panel(spark, os.path.join(data_root(), scale))
    issue = outlook.ISSUE_DATE
    got = outlook.coming_weeks(panel).toPandas()
    known = panel.filter(F.col("date") < F.lit(issue))
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, outlook.coming_weeks(known).toPandas().values))
    assert len(got) == 28 * known.select("location_id").distinct().count() and np.isfinite(got["pred_tips"]).all()
    last = known.withColumn("age", F.expr("row_number() over (partition by location_id order by date desc)")).filter("age <= 28")
    plain = impute.impute_sales_tips(known).join(last.select("location_id", "date"), ["location_id", "date"]).groupBy("location_id").agg(
        F.avg("daily_tips").alias("plain"))
    actual = impute.impute_sales_tips(panel).select("location_id", "date", "daily_tips")
    judged = spark.createDataFrame(got).join(actual, ["location_id", "date"]).join(plain, "location_id")
    loss = judged.agg(metrics.asymmetric_mae("pred_tips", "daily_tips"), metrics.asymmetric_mae("plain", "daily_tips")).first()
    assert loss[0] <= 0.95 * loss[1]


def test_drift_equals_plain_distributions(spark):
    rng = np.random.default_rng(1)
    rows = [(bool(i % 3 == 0), round(float(rng.normal(i % 3 == 0, 2)), 3), None if i % 7 else float(i % 2), 5.0, 1.0 if i % 3 else None, float(i // 3 % 50))
            for i in range(3_000)]
    frame = spark.createDataFrame(rows, "later boolean, moved double, sparse double, same double, gone double, alike double")
    names = frame.columns[1:]
    got = {r.feature: r for r in drift.feature_drift(frame.withColumnRenamed("later", "is_later"), F.col("is_later"), names).collect()}
    for c, name in enumerate(names, 1):
        train, later = (np.array([r[c] for r in rows if r[0] == side and r[c] is not None]) for side in (False, True))
        assert (got[name].n_train, got[name].n_later) == (len(train), len(later))
        if not len(train) or not len(later):
            assert got[name].drift is None
            continue
        train, later = (np.round(v + 1e-9, 2) for v in (train, later))
        want = max(abs((train <= x).mean() - (later <= x).mean()) for x in np.r_[train, later])
        assert abs(got[name].drift - want) < 0.005
    assert got["same"].drift == got["alike"].drift == 0 and got["gone"].mean_later is None


def test_means_as_known_each_morning(spark):
    """For some mornings, the panel is built again from the records that had been written by then."""
    lg = read_ledgers(spark, os.path.join(data_root(), "odd"))
    records = stack_records(lg.sales, lg.tips)
    got = outlook.known_tip_means(lg.locations, lg.shifts, records).toPandas()
    dates = sorted(set(got["date"]))
    mean = lambda tips: (len(tips), float(np.mean(tips)) if tips else None)
    panels = {}
    for morning in (dates[3], dates[40], dates[300], None):
        then = datetime.combine(morning or date(2100, 1, 1), datetime.min.time(), timezone.utc)
        known = records.filter((F.col("ledger") == "sales") | (F.col("created_at") < F.lit(then)))
        panel = ledger.panel_from_ledgers(lg.locations, lg.shifts, known)["panel"].filter(F.col("daily_tips").isNotNull())
        panels[morning] = {(r.location_id, r.date): float(r.daily_tips) for r in panel.select("location_id", "date", "daily_tips").collect()}
    late = 0
    for morning in (dates[3], dates[40], dates[300]):
        before = [d for d in dates if d < morning][-7:]
        for r in got[got["date"] == morning].itertuples():
            tips = [[panels[m][r.location_id, d] for d in before if (r.location_id, d) in panels[m]] for m in (morning, None)]
            for (n, average), found in zip(map(mean, tips), ((r.n_known, r.ma_7_known), (r.n_settled, r.ma_7_settled))):
                assert n == found[0] and (np.isnan(found[1]) if average is None else abs(average - found[1]) < 1e-6)
            late += tips[0] != tips[1]
    assert late and min(dates) + timedelta(days=300) < max(dates)
