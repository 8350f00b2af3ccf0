"""Open-day features against a row-by-row pandas restatement on a small built panel."""

import datetime as dt
import math
import random

import pandas as pd

from shiftcast.operators import open_days

DAYS = 40
START = dt.date(2024, 5, 1)


def _panel():
    rng = random.Random(7)
    rows = []
    for loc, city in ((1, 10), (2, 10), (3, 20), (4, None)):
        for i in range(DAYS):
            d = START + dt.timedelta(days=i)
            closed = rng.random() < 0.3 or (loc == 2 and d.weekday() == 0)
            tips = None if closed else round(rng.uniform(5, 80), 2)
            sales = None if closed or rng.random() < 0.2 else round(rng.uniform(100, 900), 2)
            if not closed and rng.random() < 0.15:
                tips = None  # open on sales alone
            rows.append((loc, city, d, sales, tips))
    return rows


def _expected(rows):
    df = pd.DataFrame(rows, columns=["location_id", "city_id", "date", "daily_sales", "daily_tips"])
    df["is_open"] = df.daily_tips.notna() | df.daily_sales.notna()
    df["y"] = df.daily_tips.fillna(0.0)  # stands in for imputed tips
    df = df.sort_values(["location_id", "date"]).reset_index(drop=True)
    out = {}
    for loc, g in df.groupby("location_id"):
        hist, feats = [], {}
        for idx, r in g.iterrows():
            if r.is_open:
                past = [h[1] for h in hist]
                f = {}
                for n in (7, 28):
                    last = past[-n:]
                    f[f"ma_{n}"] = sum(last) / len(last) if last else None
                    f[f"n_obs_{n}"] = len(last)
                same = [h[1] for h in hist if h[0].weekday() == r.date.weekday()][-4:]
                f["ma_dow_4"] = sum(same) / len(same) if same else None
                e = None
                for v in past:
                    e = v if e is None else 0.7 * e + 0.3 * v
                f["ewma_03"] = e
                hist.append((r.date, r.y))
                for c in ("ma_7", "ma_28", "ma_dow_4", "ewma_03"):
                    if f[c] is not None:
                        feats[c] = f[c]
            else:
                f = {c: feats.get(c) for c in ("ma_7", "ma_28", "ma_dow_4", "ewma_03")}
                f["n_obs_7"] = f["n_obs_28"] = None
            out[idx] = f
    for c in ("ma_7", "ma_28", "ma_dow_4", "ewma_03", "n_obs_7", "n_obs_28"):
        df[c] = [out[i][c] for i in df.index]

    def shifted(frame, value):
        # Same-day mean, shifted one row in (date, location_id) order within the group.
        daily = frame.groupby("date").agg(m=(value, "mean"), first=("location_id", "min")).sort_index()
        prev = daily.m.shift(1)
        return {(d, loc): (prev[d] if loc == daily["first"][d] else daily.m[d])
                for d, loc in zip(frame.date, frame.location_id)}

    df["open_y"] = df.y.where(df.is_open)
    city = {}
    for _, g in df[df.city_id.notna()].groupby("city_id"):
        city.update(shifted(g, "open_y"))
    glob = shifted(df, "y")
    df["city_ma_7"] = [city.get((d, loc)) for d, loc in zip(df.date, df.location_id)]
    df["global_mean"] = [glob[(d, loc)] for d, loc in zip(df.date, df.location_id)]

    def nz(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else v

    fb, base = [], []
    for _, r in df.iterrows():
        n7 = nz(r.n_obs_7)
        m = nz(r.city_ma_7) if (n7 is not None and n7 < 7) else nz(r.ma_7)
        f = m if m is not None else nz(r.global_mean)
        fb.append(f)
        base.append(nz(r.ma_dow_4) if nz(r.ma_dow_4) is not None else f)
    df["ma_7_fallback"], df["baseline"] = fb, base
    week = df.date.map(lambda d: d - dt.timedelta(days=d.weekday()))
    before = [df.is_open[(df.location_id == i) & (week == w) & (df.date < d)] for i, w, d in zip(df.location_id, week, df.date)]
    df["days_open_this_week"] = [int(b.sum()) for b in before]
    df["pct_open_week"] = [b.mean() if len(b) else None for b in before]
    return df


COLUMNS = ["ma_7", "ma_28", "n_obs_7", "n_obs_28", "ma_dow_4", "ewma_03", "city_ma_7", "global_mean",
           "ma_7_fallback", "baseline", "days_open_this_week", "pct_open_week"]


def test_open_day_features_match_row_by_row(spark):
    rows = _panel()
    sdf = spark.createDataFrame(rows, "location_id bigint, city_id bigint, date date, daily_sales double, "
                                      "daily_tips double")
    marked = open_days.mark_open_days(sdf)
    imputed = marked.withColumn("daily_tips", marked.daily_tips.cast("double")).fillna(0.0, ["daily_tips"])
    got = open_days.open_day_features(imputed).toPandas().sort_values(["location_id", "date"])
    want = _expected(rows).sort_values(["location_id", "date"])
    assert len(got) == len(want) == 4 * DAYS
    assert list(got.is_open) == list(want.is_open)
    for c in COLUMNS:
        for a, b, loc, d in zip(got[c], want[c], got.location_id, got.date):
            a = None if a is None or (isinstance(a, float) and math.isnan(a)) else float(a)
            b = None if b is None or (isinstance(b, float) and math.isnan(b)) else float(b)
            assert (a is None) == (b is None), (c, loc, d, a, b)
            if a is not None:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (c, loc, d, a, b)
