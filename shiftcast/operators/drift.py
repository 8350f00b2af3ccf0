"""How far the distributions of model features have moved between two periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcast.operators.features import FEATURE_COLUMNS
from shiftcast.operators.ordering import with_running_totals

DECIMALS = 2


def feature_drift(frame: DataFrame, is_later: Column, features=FEATURE_COLUMNS) -> DataFrame:
    """Per feature, counts and means of the earlier ('train') and later rows, and the largest distance (``drift``)
    between the shares of values up to any number.

    Values are counted by ``DECIMALS`` decimals before they are sorted, so the sort sees distinct values alone. The
    distance is exact; it is null when either period has no values.
    """
    long = (frame.withColumn("later", is_later).unpivot(["later"], list(features), "feature", "value")
            .filter(F.col("value").isNotNull()))
    rounded = F.round("value", DECIMALS) + F.lit(0.0)  # -0.0 counts as 0.0
    train, later = ~F.col("later"), F.col("later")
    counts = long.groupBy("feature", rounded.alias("x")).agg(F.count_if(train).alias("n_train"), F.count_if(later).alias("n_later"))
    stats = long.groupBy("feature").agg(
        F.count_if(train).alias("n_train"), F.count_if(later).alias("n_later"),
        F.avg(F.when(train, F.col("value"))).alias("mean_train"), F.avg(F.when(later, F.col("value"))).alias("mean_later"))
    upto = with_running_totals(counts, ["feature"], "x", ["n_train", "n_later"]).select(
        "feature", F.col("n_train").alias("upto_train"), F.col("n_later").alias("upto_later"))
    # The distance of two fractions over their common denominator is exactly 0 for equal shares.
    apart = F.abs(F.col("upto_train").cast("decimal(19,0)") * F.col("n_later") - F.col("upto_later").cast("decimal(19,0)") * F.col("n_train"))
    drift = upto.join(stats, "feature").groupBy("feature").agg(F.max(
        F.try_divide(apart.cast("double"), F.col("n_train").cast("double") * F.col("n_later"))).alias("drift"))
    names = frame.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (names.join(stats, "feature", "left").join(drift, "feature", "left").fillna(0, ["n_train", "n_later"])
            .select("feature", "n_train", "n_later", "mean_train", "mean_later", "drift"))
