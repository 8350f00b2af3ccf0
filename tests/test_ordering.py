"""Exact medians and codes in sort order, without one task that sees every row."""

import statistics

import pytest
from pyspark.sql import functions as F

from shiftcast.operators.ordering import global_exact_median, sequential_codes


@pytest.mark.parametrize("values", [
    [3.0], [1.0, 2.0], [5.0, None, -1.0, 2.5], [0.2] * 7 + [0.1, 0.9], [1.0] * 5 + [2.0] * 5, [float(i * i % 101) for i in range(500)],
])
@pytest.mark.parametrize("accuracy", [2, 100_000])
def test_median_is_exact_however_rough_the_sketch(spark, values, accuracy):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert global_exact_median(df, "x", accuracy) == statistics.median(v for v in values if v is not None)


def test_median_of_mostly_equal_values(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 5 < 3, 0.15).otherwise(F.col("id") / 20_000).alias("x"))
    assert global_exact_median(df, "x", 50) == statistics.median(r[0] for r in df.collect())


def test_median_without_values(spark):
    assert global_exact_median(spark.createDataFrame([(None,)], "x double"), "x") is None


def test_codes_follow_the_order_across_tasks(spark):
    df = spark.range(0, 5_000, 1, 7).select((F.col("id") * 7919 % 5_003).alias("id"), (F.col("id") % 3 == 0).alias("seen"))
    rows = sequential_codes(df, [F.col("seen").desc(), F.col("id").asc()]).collect()
    rows.sort(key=lambda r: (not r.seen, r.id))
    assert [r.code for r in rows] == list(range(5_000))


def test_codes_of_an_empty_table(spark):
    assert sequential_codes(spark.createDataFrame([], "id long"), ["id"]).count() == 0
