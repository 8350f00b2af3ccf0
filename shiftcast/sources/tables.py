"""Access to the landed Parquet tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def require_columns(df: DataFrame, required: list[str] | tuple[str, ...], what: str) -> DataFrame:
    """Fail at plan time when a required column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim, lower-case and turn spaces into '_' in every column name."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])
