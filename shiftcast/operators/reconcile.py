"""Compare a landed panel with a fresh one, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AMOUNTS = ("daily_sales", "daily_tips")
TOLERANCE = 0.005


def matched_days(landed: DataFrame, fresh: DataFrame) -> DataFrame:
    """Both sides' amounts per location and date, and which sides have the day."""
    side = lambda df, name: df.select("location_id", "date", F.lit(True).alias(f"in_{name}"), *(F.col(a).alias(f"{name}_{a}") for a in AMOUNTS))
    return side(landed, "landed").join(side(fresh, "fresh"), ["location_id", "date"], "full").fillna(False, ["in_landed", "in_fresh"])


def _changed(amount: str):
    landed, fresh = F.col(f"landed_{amount}"), F.col(f"fresh_{amount}")
    apart = F.coalesce(F.abs(fresh - landed) > TOLERANCE, F.lit(False))
    return F.col("in_landed") & F.col("in_fresh") & ((landed.isNull() != fresh.isNull()) | apart)


def changed_days(days: DataFrame) -> DataFrame:
    """The added, lost and changed days with both sides' amounts."""
    what = F.when(~F.col("in_landed"), "added").when(~F.col("in_fresh"), "lost").when(_changed("daily_sales") | _changed("daily_tips"), "changed")
    return days.withColumn("change", what).filter(F.col("change").isNotNull()).drop("in_landed", "in_fresh")


def changes_per_location(days: DataFrame) -> DataFrame:
    """Counts of added, lost, matched and changed days per location, and by how much the matched amounts changed."""
    both = F.col("in_landed") & F.col("in_fresh")
    total = lambda a: F.coalesce(F.sum(F.when(both, F.col(f"fresh_{a}") - F.col(f"landed_{a}"))), F.lit(0.0))
    return days.groupBy("location_id").agg(
        F.count_if(~F.col("in_fresh")).alias("n_landed_only"), F.count_if(~F.col("in_landed")).alias("n_fresh_only"),
        F.count_if(both).alias("n_both"), F.count_if(_changed("daily_sales")).alias("n_sales_changed"),
        F.count_if(_changed("daily_tips")).alias("n_tips_changed"), total("daily_sales").alias("sales_change"), total("daily_tips").alias("tips_change"))
