"""From shift ledgers to event-netted daily totals and a dense panel.

Plan shape: both ledgers are stacked into one long record table, shuffled
once by ``shift_id`` (dedupe of record ids and the join to shifts share that
partitioning), then reduced to one row per location and day. Over larger
ledgers every shuffle has a number of tasks that grows with the records.
"""

from __future__ import annotations

from datetime import datetime, timezone
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.functions import city_key, json_truthy, micros_between, utc_day
from shiftcast.operators.ordering import sequential_codes

# Reporting window of the panel: shift business dates, both ends included.
PANEL_START = datetime(2024, 5, 1, tzinfo=timezone.utc)
PANEL_END = datetime(2025, 9, 1, tzinfo=timezone.utc)

# Name of the internal test site kept out of the panel (compared ignoring case).
TEST_SITE_NAMES = ("Updated design Test location",)

# Metadata keys marking event and comparison sites.
EXCLUDING_FLAGS = ("allow_event_shifts", "is_comparison_location")

LATE_AFTER_HOURS = 24

# Records that one task holds in memory.
RECORDS_PER_TASK = 500_000


def eligible_locations(locations: DataFrame, exclude_names=TEST_SITE_NAMES,
                       excluding_flags=EXCLUDING_FLAGS) -> DataFrame:
    """Active, fully onboarded locations that are neither test, event nor comparison sites."""
    cond = F.col("is_active").eqNullSafe(True) & F.col("is_simple_onboarding").eqNullSafe(False)
    lowered = [n.lower() for n in exclude_names]
    cond = cond & (F.col("name").isNull() | ~F.lower(F.col("name")).isin(*lowered))
    for key in excluding_flags:
        cond = cond & ~json_truthy(_optional(locations, "metadata", "string"), key)
    return locations.filter(cond).select(
        "id", "name", _optional(locations, "nickname", "string").alias("nickname"),
        city_key("city").alias("city_key"), _optional(locations, "province", "string").alias("province"),
        _optional(locations, "event_location_id", "bigint").alias("event_location_id"))


def _optional(df: DataFrame, name: str, type_name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast(type_name)


def eligible_shifts(shifts: DataFrame, start: datetime = PANEL_START, end: datetime = PANEL_END) -> DataFrame:
    """Shifts that count toward daily totals, with their UTC day."""
    cond = (F.col("business_date").between(F.lit(start), F.lit(end))
            & F.col("payments_paused").eqNullSafe(False)
            & F.col("shift_period").eqNullSafe("")
            & F.col("is_simple_onboarding").eqNullSafe(False))
    return shifts.filter(cond).select("shift_id", "location_id", utc_day("business_date").alias("day"))


def tasks_for(records: DataFrame, records_per_task: int = RECORDS_PER_TASK) -> int | None:
    """The number of tasks among which the steps over larger ledgers deal their rows; None for small ledgers.

    Adaptive execution merges partitions by their compressed size, which says little about the memory that their many
    short rows take. So larger ledgers get a fixed number of partitions, which grows with the number of records.
    """
    spark = records.sparkSession
    needed = ceil(records.count() / records_per_task)
    if needed <= spark.sparkContext.defaultParallelism:
        return None
    return max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Rows partitioned by ``keys`` among ``tasks``; as they are when the number is left to adaptive execution."""
    return rows.repartition(tasks, *keys) if tasks else rows


def counted_records(records: DataFrame, shifts_ok: DataFrame, records_per_task: int = RECORDS_PER_TASK) -> DataFrame:
    """Distinct records whose shift is eligible, tagged with the shift's location and day."""
    return _counted(records, shifts_ok, tasks_for(records, records_per_task))


def _counted(records: DataFrame, shifts_ok: DataFrame, tasks: int | None) -> DataFrame:
    """Records are partitioned by ``shift_id`` once; the dedupe of record ids and the join to the shifts both reuse that."""
    records = records.select("ledger", "record_id", "shift_id", "amount")
    by_shift = records.repartition(tasks, "shift_id") if tasks else records.repartition("shift_id")
    return by_shift.dropDuplicates(["shift_id", "ledger", "record_id"]).join(shifts_ok, "shift_id", "inner")


def daily_ledger_totals(records: DataFrame, shifts_ok: DataFrame, tasks: int | None = None) -> DataFrame:
    """Exact sales and tip sums and record counts per location and UTC day.

    ``tasks`` is what ``tasks_for`` gives for the records, for callers that know it already.
    """
    tasks = tasks or tasks_for(records)
    counted = _counted(records, shifts_ok, tasks).select("location_id", "day", "ledger", "amount")
    is_sales = F.col("ledger") == "sales"
    is_tips = F.col("ledger") == "tips"
    return dealt(counted, tasks, "location_id", "day").groupBy("location_id", "day").agg(
        F.sum(F.when(is_sales, F.col("amount"))).alias("total_sales"),
        F.sum(F.when(is_tips, F.col("amount"))).alias("total_tips"),
        F.count_if(is_sales).alias("n_sales_records"),
        F.count_if(is_tips).alias("n_tip_records"))


def sales_day_spine(records: DataFrame, shifts_ok: DataFrame, tasks: int | None = None) -> DataFrame:
    """Days with at least one eligible sales record, at any location.

    ``tasks`` is what ``tasks_for`` gives for the records, for callers that know it already.
    """
    tasks = tasks or tasks_for(records)
    sales_shifts = dealt(records.filter(F.col("ledger") == "sales").select("shift_id"), tasks, "shift_id").distinct()
    return shifts_ok.join(sales_shifts, "shift_id", "left_semi").select("day").distinct()


def event_netting_detail(totals: DataFrame, locations_ok: DataFrame, tasks: int | None = None) -> DataFrame:
    """Base and event totals side by side, one row per base location and day.

    The event side is the linked location's totals (it need not be eligible).
    Both sides are stacked and folded with one aggregation instead of a full
    outer join. ``tasks`` is the number from ``tasks_for`` for the ledgers behind the totals.
    """
    links = locations_ok.select(F.col("id").alias("location_id"), "event_location_id")
    base = (totals.join(links, "location_id", "inner")
            .select("location_id", "day", "event_location_id",
                    F.lit(True).alias("is_base"), "total_sales", "total_tips"))
    event = (totals.withColumnRenamed("location_id", "event_location_id")
             .join(links.filter(F.col("event_location_id").isNotNull()), "event_location_id", "inner")
             .select("location_id", "day", "event_location_id",
                     F.lit(False).alias("is_base"), "total_sales", "total_tips"))
    both = dealt(base.unionByName(event), tasks, "location_id", "day")
    return both.groupBy("location_id", "day").agg(
        F.first("event_location_id", ignorenulls=True).alias("event_location_id"),
        F.max(F.when(F.col("is_base"), F.col("total_sales"))).alias("base_sales"),
        F.max(F.when(F.col("is_base"), F.col("total_tips"))).alias("base_tips"),
        F.max(F.when(~F.col("is_base"), F.col("total_sales"))).alias("event_sales"),
        F.max(F.when(~F.col("is_base"), F.col("total_tips"))).alias("event_tips"))


def _net(base: str, event: str):
    return F.when(F.col(base).isNull(), F.lit(None)) \
        .when(F.col(event).isNull(), F.col(base)) \
        .otherwise(F.col(base) - F.col(event)).cast("decimal(28,2)")


def net_event_amounts(totals: DataFrame, locations_ok: DataFrame, tasks: int | None = None) -> DataFrame:
    """Base totals minus linked event totals, separately for sales and tips."""
    detail = event_netting_detail(totals, locations_ok, tasks)
    return detail.select("location_id", "day", "event_location_id",
                         _net("base_sales", "event_sales").alias("net_sales"),
                         _net("base_tips", "event_tips").alias("net_tips"))


def event_netting_impact(totals: DataFrame, locations_ok: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per linked base location: days, event-only days, negative days and amounts removed."""
    linked = locations_ok.filter(F.col("event_location_id").isNotNull())
    detail = event_netting_detail(totals, linked, tasks)
    net_s, net_t = _net("base_sales", "event_sales"), _net("base_tips", "event_tips")
    zero = F.lit(0).cast("decimal(28,2)")
    both_s = F.col("base_sales").isNotNull() & F.col("event_sales").isNotNull()
    both_t = F.col("base_tips").isNotNull() & F.col("event_tips").isNotNull()
    impact = detail.groupBy("location_id").agg(
        F.count("*").alias("n_days"),
        F.count_if(F.col("base_sales").isNull() & F.col("base_tips").isNull()
                   & (F.col("event_sales").isNotNull() | F.col("event_tips").isNotNull()))
        .alias("n_event_only_days"),
        F.count_if((net_s < 0) | (net_t < 0)).alias("n_negative_days"),
        F.coalesce(F.sum(F.when(both_s, F.col("event_sales"))), zero).cast("decimal(28,2)").alias("sales_removed"),
        F.coalesce(F.sum(F.when(both_t, F.col("event_tips"))), zero).cast("decimal(28,2)").alias("tips_removed"))
    # A linked location without any totals has a row of zeros.
    return (linked.select(F.col("id").alias("location_id"), "event_location_id").join(impact, "location_id", "left")
            .fillna(0, ["n_days", "n_event_only_days", "n_negative_days", "sales_removed", "tips_removed"]))


def city_dictionary(locations_ok: DataFrame) -> DataFrame:
    """Distinct city keys of eligible locations numbered 0, 1, 2 ... in code-point order."""
    cities = locations_ok.select(F.col("city_key").alias("city_name")).filter(F.col("city_name").isNotNull()).distinct()
    return sequential_codes(cities, ["city_name"], "city_id").select("city_name", "city_id")


def location_dimension(locations_ok: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Eligible locations with their city key and code."""
    return (locations_ok.join(dictionary, locations_ok["city_key"] == dictionary["city_name"], "left")
            .select(F.col("id").alias("location_id"), F.col("name").alias("location_name"),
                    F.col("nickname").alias("location_nickname"), F.col("city_key").alias("location_city"),
                    "city_id", "province"))


def densify_panel(dimension: DataFrame, spine: DataFrame, netted: DataFrame,
                  start: datetime = PANEL_START, end: datetime = PANEL_END) -> DataFrame:
    """One row per eligible location and spine day, with netted amounts (null when absent).

    The grid is generated per location from the reporting window, whose length
    bounds the spine, so the spine is broadcast with a proven size; no cross
    join is planned.
    """
    days = F.sequence(F.lit(start.date() if isinstance(start, datetime) else start),
                      F.lit(end.date() if isinstance(end, datetime) else end))
    grid = (dimension.select("*", F.explode(days).alias("date"))
            .join(F.broadcast(spine.withColumnRenamed("day", "date")), "date", "left_semi"))
    amounts = netted.select("location_id", F.col("day").alias("date"),
                            F.col("net_sales").alias("daily_sales"), F.col("net_tips").alias("daily_tips"))
    return (grid.join(amounts, ["location_id", "date"], "left")
            .select("date", "location_id", "location_name", "location_nickname", "location_city",
                    "city_id", "province", "daily_sales", "daily_tips"))


def distinct_records_with_shift(records: DataFrame, shifts: DataFrame) -> DataFrame:
    """Distinct records (copies share an id) with their shift's location and business date.

    Orphans (shift missing) keep null shift columns and ``has_shift`` false.
    """
    copies = (records.groupBy("ledger", "record_id")
              .agg(F.first("shift_id").alias("shift_id"), F.first("amount").alias("amount"),
                   F.first("created_at").alias("created_at"), F.count("*").alias("n_copies")))
    s = shifts.select("shift_id", "location_id", "business_date", F.lit(True).alias("has_shift"))
    return (copies.join(s, "shift_id", "left")
            .withColumn("has_shift", F.coalesce(F.col("has_shift"), F.lit(False))))


def ledger_quality_report(records: DataFrame, shifts: DataFrame, shifts_ok: DataFrame,
                          late_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Counts and shares of repeated, orphan, null, negative, late and ineligible records."""
    detail = distinct_records_with_shift(records, shifts)
    ok = shifts_ok.select("shift_id", F.lit(True).alias("eligible"))
    detail = detail.join(ok, "shift_id", "left")
    late_micros = late_hours * 3_600_000_000
    agg = detail.groupBy("ledger").agg(
        F.count("*").alias("n_records"),
        (F.sum("n_copies") - F.count("*")).alias("repeated_rows"),
        F.count_if(~F.col("has_shift")).alias("orphan_records"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
        F.count_if(F.col("has_shift") & (micros_between("created_at", "business_date") > late_micros))
        .alias("late_records"),
        F.count_if(F.col("has_shift") & F.col("eligible").isNull()).alias("ineligible_shift_records"))
    checks = ["repeated_rows", "orphan_records", "null_amounts", "negative_amounts", "late_records",
              "ineligible_shift_records"]
    # Both ledgers are reported, also one without records; its shares are null.
    names = records.sparkSession.createDataFrame([("sales",), ("tips",)], "ledger string")
    long = names.join(agg, "ledger", "left").fillna(0).unpivot(["ledger", "n_records"], checks, "check", "n")
    return long.select("ledger", "check", F.col("n").cast("bigint").alias("n"),
                       F.try_divide("n", "n_records").cast("double").alias("share"))


def clean_ledger_records(records: DataFrame, shifts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct records into clean ones (shift exists) and quarantined orphans with a reason."""
    detail = distinct_records_with_shift(records, shifts)
    cols = ["ledger", "record_id", "shift_id", "amount", "created_at"]
    clean = detail.filter(F.col("has_shift")).select(*cols)
    orphans = detail.filter(~F.col("has_shift")).select(*cols, F.lit("shift_id not in shifts").alias("reason"))
    return clean, orphans


def late_arrival_profile(records: DataFrame, shifts: DataFrame, late_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per location: records, late records (over a day after the shift), late share and worst lateness."""
    detail = distinct_records_with_shift(records, shifts).filter(F.col("has_shift"))
    lateness = micros_between("created_at", "business_date")
    late = lateness > late_hours * 3_600_000_000
    return detail.groupBy("location_id").agg(
        F.count("*").alias("n_records"),
        F.count_if(late).alias("n_late"),
        (F.count_if(late) / F.count("*")).cast("double").alias("late_share"),
        F.floor(F.max(F.when(late, lateness)) / F.lit(86_400_000_000)).cast("bigint").alias("max_late_days"))


def panel_from_ledgers(locations: DataFrame, shifts: DataFrame, records: DataFrame,
                       start: datetime = PANEL_START, end: datetime = PANEL_END) -> dict[str, DataFrame]:
    """The extraction flow: every intermediate table of ledger -> dense panel."""
    locs = eligible_locations(locations)
    shifts_ok = eligible_shifts(shifts, start, end)
    tasks = tasks_for(records)
    totals = daily_ledger_totals(records, shifts_ok, tasks)
    spine = sales_day_spine(records, shifts_ok, tasks)
    netted = net_event_amounts(totals, locs, tasks)
    dictionary = city_dictionary(locs)
    dimension = location_dimension(locs, dictionary)
    panel = densify_panel(dimension, spine, netted, start, end)
    return {"locations": locs, "shifts": shifts_ok, "totals": totals, "spine": spine, "netted": netted,
            "dictionary": dictionary, "dimension": dimension, "panel": panel}


