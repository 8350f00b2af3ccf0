"""Steps over larger panels deal their rows among more tasks, with the results of small panels."""

from pyspark.sql import functions as F

from shiftcast.operators import ledger, weather
from shiftcast.plans import features_flow, ledger_flow
from shiftcast.sources.panel import typed_panel

TASKS = 23


def _panel(spark):
    """60 days of 20 locations in 4 cities; some amounts are missing."""
    n = F.col("id")
    return spark.range(1200).select(
        (n % 20).alias("location_id"), (n % 4).alias("city_id"), F.date_add(F.lit("2025-01-01").cast("date"), (n / 20).cast("int")).alias("date"),
        F.when(n % 7 != 0, 100.0 + n * n % 89).alias("daily_sales"), F.when(n % 11 != 0, 10.0 + n * n % 13).alias("daily_tips"))


def _run(spark, group, step):
    """The sorted rows of a step, and how many tasks its stages had."""
    spark.sparkContext.setJobGroup(group, group)
    rows = sorted(step().collect(), key=str)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return rows, [s.numTasks for s in stages if s]


def test_backtest_of_a_larger_panel(spark, monkeypatch):
    monkeypatch.setattr(ledger_flow, "ledger_panel_doubles", lambda *_: _panel(spark))
    expected, small = _run(spark, "small-backtest", lambda: features_flow.trailing_mean_backtest(spark, ""))
    monkeypatch.setattr(ledger, "tasks_for", lambda *_: TASKS)
    rows, large = _run(spark, "large-backtest", lambda: features_flow.trailing_mean_backtest(spark, ""))
    assert TASKS not in small and large.count(TASKS) >= 2
    rounded = lambda found: [[round(v, 9) for v in r] for r in found]
    assert len(rows) == 10 and rounded(rows) == rounded(expected)


def test_weather_gaps_of_a_larger_panel(spark):
    n = F.xxhash64("location_id", "date")
    joined = _panel(spark).withColumns({m: F.when(n % 5 == i, n % 30 + 0.5) for i, m in enumerate(weather.MEASURES)})
    expected, small = _run(spark, "small-weather", lambda: weather.fill_weather_panel_scope(joined))
    rows, large = _run(spark, "large-weather", lambda: weather.fill_weather_panel_scope(joined, tasks=TASKS))
    assert TASKS not in small and large.count(TASKS) >= 2
    assert rows == expected


def test_first_lines_of_a_larger_landed_panel(spark):
    raw = _panel(spark).select(*(F.col(c).cast("string").alias(c) for c in ("date", "daily_sales", "daily_tips")), "location_id", "city_id")
    raw = raw.withColumn("line_no", F.lit(1)).unionByName(raw.withColumns({"line_no": F.lit(2), "daily_tips": F.lit("0")}))
    expected, small = _run(spark, "small-landed", lambda: typed_panel(raw))
    rows, large = _run(spark, "large-landed", lambda: typed_panel(raw, TASKS))
    assert TASKS not in small and TASKS in large
    assert len(rows) == 1200 and rows == expected
