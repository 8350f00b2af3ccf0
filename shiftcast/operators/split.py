"""Per-location train / validation / test splits of exact sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEST_PCT = 15
VAL_PCT = 15


def _assign(df: DataFrame, order, test_pct: int, val_pct: int, entity: str) -> DataFrame:
    w_all = Window.partitionBy(entity)
    ranked = df.withColumns({"__n": F.count("*").over(w_all),
                             "__r": F.row_number().over(Window.partitionBy(entity).orderBy(*order)) - 1})
    n_test = F.floor(F.col("__n") * test_pct / 100)
    n_val = F.floor(F.col("__n") * val_pct / 100)
    split = F.when(F.col("__r") < n_test, "test").when(F.col("__r") < n_test + n_val, "val").otherwise("train")
    return ranked.withColumn("split", split).drop("__n", "__r")


def split_random(df: DataFrame, seed: int = 42, test_pct: int = TEST_PCT, val_pct: int = VAL_PCT,
                 entity: str = "location_id") -> DataFrame:
    """floor(15% n) test rows, as many validation rows, the rest train, chosen by a seeded hash.

    The hash of (seed, entity, date) fixes the choice independently of row
    order and partitioning; ties cannot reorder because the date breaks them.
    """
    key = F.xxhash64(F.lit(seed), F.col(entity), F.col("date"))
    return _assign(df, [key, F.col("date")], test_pct, val_pct, entity)


def split_by_time(df: DataFrame, test_pct: int = TEST_PCT, val_pct: int = VAL_PCT,
                  entity: str = "location_id") -> DataFrame:
    """The latest floor(15% n) rows are test, the ones just before validation, earlier rows train."""
    return _assign(df, [F.col("date").desc()], test_pct, val_pct, entity)
