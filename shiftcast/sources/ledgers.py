"""The operational ledger tables: locations, shifts, sales and tip records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.sources.tables import read_table, require_columns


@dataclass(frozen=True)
class Ledgers:
    locations: DataFrame
    shifts: DataFrame
    sales: DataFrame
    tips: DataFrame


def read_ledgers(spark: SparkSession, tables_dir: str) -> Ledgers:
    """Scan the four ledger tables once each."""
    locations = require_columns(read_table(spark, tables_dir, "locations"),
                                ("id", "name", "city", "is_active", "is_simple_onboarding"), "locations")
    shifts = require_columns(read_table(spark, tables_dir, "shifts"),
                             ("shift_id", "location_id", "business_date"), "shifts")
    sales = require_columns(read_table(spark, tables_dir, "shift_sales"),
                            ("sale_id", "shift_id", "net_sales"), "shift_sales")
    tips = require_columns(read_table(spark, tables_dir, "shift_tips"),
                           ("tip_id", "shift_id", "total_tips"), "shift_tips")
    return Ledgers(locations, shifts, sales, tips)


def stack_records(sales: DataFrame, tips: DataFrame) -> DataFrame:
    """Both ledgers in one long table: ledger, record_id, shift_id, amount, created_at.

    Every row is kept, repeats included.
    """
    def side(df: DataFrame, name: str, id_col: str, amount_col: str) -> DataFrame:
        created = F.col("created_at") if "created_at" in df.columns else F.lit(None).cast("timestamp")
        return df.select(F.lit(name).alias("ledger"), F.col(id_col).alias("record_id"), "shift_id",
                         F.col(amount_col).cast("decimal(18,2)").alias("amount"),
                         created.alias("created_at"))
    return side(sales, "sales", "sale_id", "net_sales").unionByName(side(tips, "tips", "tip_id", "total_tips"))
