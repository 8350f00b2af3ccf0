"""Idempotent merge of per-increment deltas into a daily totals table.

The table is Parquet, partitioned by ``day`` and keyed by (location_id, day).
Every key remembers the last increment merged into it; deltas of increments
at or below that mark are skipped, so re-applying an increment (a replayed
micro-batch, a re-run after a crash) changes nothing. Only the day partitions
an increment touches are read and rewritten.

A merge is staged in full before it replaces those partitions, and marked once
it has. If a crash leaves the mark out, the next merge first repeats the
replacement from the staged rows, so no partition stays lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions import utc_day

KEY = ["location_id", "day"]
TABLE_COLUMNS = ["location_id", "day", "total_sales", "total_tips", "n_sales_records", "n_tip_records",
                 "last_record_at", "n_revisions", "last_increment"]
_SCHEMA = ("location_id bigint, day date, total_sales decimal(28,2), total_tips decimal(28,2), "
           "n_sales_records bigint, n_tip_records bigint, last_record_at timestamp, n_revisions bigint, "
           "last_increment bigint")


def record_deltas(records: DataFrame, shifts_ok: DataFrame, increment: F.Column) -> DataFrame:
    """Per (location_id, day, increment): sums, counts and latest write time of counted records.

    ``records`` must already hold each record id once.
    """
    counted = records.join(shifts_ok, "shift_id", "inner").withColumn("increment", increment.cast("bigint"))
    is_sales, is_tips = F.col("ledger") == "sales", F.col("ledger") == "tips"
    return counted.groupBy(*KEY, "increment").agg(
        F.sum(F.when(is_sales, F.col("amount"))).cast("decimal(28,2)").alias("total_sales"),
        F.sum(F.when(is_tips, F.col("amount"))).cast("decimal(28,2)").alias("total_tips"),
        F.count_if(is_sales).alias("n_sales_records"),
        F.count_if(is_tips).alias("n_tip_records"),
        F.max("created_at").alias("last_record_at"))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def _staged_merges(spark: SparkSession, staging_root: str) -> list[str]:
    """Names of the merges staged so far, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(staging_root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(n for n in names if n.startswith("merge-") and not n.endswith(".done"))


def _publish(spark: SparkSession, staged: str, table_path: str) -> None:
    """Replace the day partitions that a staged merge holds, then mark it as done."""
    # Rebalanced by day: few files per touched day (adaptive execution splits a heavy one),
    # so repeated merges do not multiply small files.
    (spark.read.parquet(staged).select(*TABLE_COLUMNS).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_path))
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{staged}.done")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def finish_last_merge(spark: SparkSession, table_path: str, staging_root: str) -> None:
    """Repeat the last merge's replacement if it was staged in full but never marked as done."""
    for name in _staged_merges(spark, staging_root)[-1:]:
        staged = os.path.join(staging_root, name)
        if table_exists(spark, os.path.join(staged, "_SUCCESS")) and not table_exists(spark, f"{staged}.done"):
            _publish(spark, staged, table_path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(path)


def _add(a: str, b: str, typ: str) -> F.Column:
    x, y = F.col(f"o.{a}"), F.col(f"d.{b}")
    return F.when(x.isNull() & y.isNull(), F.lit(None)).otherwise(
        F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))).cast(typ)


def merge_deltas(spark: SparkSession, table_path: str, deltas: DataFrame, staging_root: str, per_revision: int = 1) -> None:
    """Merge deltas (one row per key and increment) into the table; a no-op for merged increments.

    ``per_revision`` neighbouring increments count as one revision of a row.
    """
    finish_last_merge(spark, table_path, staging_root)
    # The touched days are at most the calendar days the table spans, whatever the
    # data size; listing them lets the scan read only those day partitions.
    touched = [r[0] for r in deltas.select("day").distinct().collect()]
    if not touched:
        return
    old = read_totals(spark, table_path).filter(F.col("day").isin(touched))
    fresh = (deltas.join(old.select(*KEY, "last_increment"), KEY, "left").withColumn("revision", F.floor(F.col("increment") / per_revision))
             .filter(F.col("increment") > F.coalesce(F.col("last_increment"), F.lit(-1)))
             .groupBy(*KEY).agg(
                 F.sum("total_sales").alias("total_sales"), F.sum("total_tips").alias("total_tips"),
                 F.sum("n_sales_records").alias("n_sales_records"), F.sum("n_tip_records").alias("n_tip_records"),
                 F.max("last_record_at").alias("last_record_at"), (F.count_distinct("revision") - F.max((F.col("revision") == F.coalesce(F.floor(F.col("last_increment") / per_revision), F.lit(-1)))
                                                       .cast("int"))).alias("n_revisions"),
                 F.max("increment").alias("last_increment")))
    o, d = old.alias("o"), fresh.alias("d")
    merged = o.join(d, [F.col("o.location_id") == F.col("d.location_id"), F.col("o.day") == F.col("d.day")], "full")
    out = merged.select(
        F.coalesce("o.location_id", "d.location_id").alias("location_id"),
        F.coalesce("o.day", "d.day").alias("day"),
        _add("total_sales", "total_sales", "decimal(28,2)").alias("total_sales"),
        _add("total_tips", "total_tips", "decimal(28,2)").alias("total_tips"),
        _add("n_sales_records", "n_sales_records", "bigint").alias("n_sales_records"),
        _add("n_tip_records", "n_tip_records", "bigint").alias("n_tip_records"),
        F.greatest("o.last_record_at", "d.last_record_at").alias("last_record_at"),
        _add("n_revisions", "n_revisions", "bigint").alias("n_revisions"),
        F.greatest("o.last_increment", "d.last_increment").cast("bigint").alias("last_increment"))
    # Stage first: a table cannot be overwritten while the same job reads it.
    staged = os.path.join(staging_root, f"merge-{len(_staged_merges(spark, staging_root)):08d}")
    out.write.mode("overwrite").parquet(staged)
    _publish(spark, staged, table_path)


def increments_by_created_day(records: DataFrame) -> F.Column:
    """Increment id of a record: its UTC write date as days since the epoch."""
    return F.unix_date(utc_day("created_at"))
