"""Daily ledger totals kept current by a structured stream of ledger records.

Records (ledger, record_id, shift_id, amount, created_at) arrive as Parquet
files in a landing folder. The stream drops record ids it has already seen;
that state lives in the checkpoint, so copies in later micro-batches or after a
restart count once. There is no watermark: a record is never dropped for
lateness, so the dedupe state holds every record id (RocksDB keeps it on disk,
spread over the shuffle partitions).

Each micro-batch runs once: its per-day deltas are written to a staged table
named by the batch id, then merged into the totals table. A replayed batch
rewrites the same staged table and the merge skips it, because every key
remembers the last batch merged into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftcast.streaming.merge import merge_deltas, read_totals, record_deltas

RECORD_SCHEMA = "ledger string, record_id bigint, shift_id bigint, amount decimal(18,2), created_at timestamp"
OUTPUT_COLUMNS = ["location_id", "day", "total_sales", "total_tips", "n_sales_records", "n_tip_records"]
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Commits write only the ids of their batch, and an id is put without a second lookup that merely counts rows.
ROCKSDB_SETTINGS = {"spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
                    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}


def read_landed_records(spark: SparkSession, landing_dir: str, files_per_trigger: int = 8) -> DataFrame:
    """A stream of ledger records from Parquet files landing in ``landing_dir`` (oldest files first)."""
    return (spark.readStream.schema(RECORD_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def start_daily_totals_stream(records: DataFrame, shifts_ok: DataFrame, table_path: str,
                              checkpoint_dir: str, available_now: bool = True,
                              interval: str = "1 minute") -> StreamingQuery:
    """Start, or resume from ``checkpoint_dir``, the stream that upserts ``table_path``.

    ``records`` is a streaming frame of ledger records; ``shifts_ok`` the static
    eligible shifts (shift_id, location_id, day). With ``available_now`` the
    query consumes what has landed and stops; otherwise it triggers every
    ``interval``.
    """
    spark = records.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        for key, value in ROCKSDB_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    distinct = records.dropDuplicates(["ledger", "record_id"])
    staging_root = os.path.join(checkpoint_dir, "staging")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        staged = os.path.join(staging_root, f"deltas-{batch_id}")
        record_deltas(batch, shifts_ok, F.lit(batch_id)).write.mode("overwrite").parquet(staged)
        merge_deltas(session, table_path, session.read.parquet(staged), staging_root)

    writer = (distinct.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", os.path.join(checkpoint_dir, "stream")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def daily_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained table with the published columns."""
    return read_totals(spark, table_path).select(*OUTPUT_COLUMNS)
