"""Weather join, gap filling, flags and coverage audits.

The panel-order fill is done in two levels so that a very large city never
lands in one task: each (city, location) series is filled on its own, and only
one summary row per location crosses location boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.operators.ledger import dealt
from shiftcast.operators.ordering import previous_non_null
from shiftcast.session import materialize

MEASURES = ("temp_max", "temp_min", "temp_mean", "precip_mm")
RAIN_MM = 1.0
STORM_MM = 10.0


def attach_weather(panel: DataFrame, weather: DataFrame, measures=MEASURES) -> DataFrame:
    """Left join of panel rows to city weather on (city_id, date).

    Weather is first reduced to the panel's cities (a semi join the optimizer
    can turn into a runtime filter); the join strategy is left to AQE, since the
    weather table grows with cities x days.
    """
    w = weather.select("city_id", "date", *measures)
    w = w.join(panel.select("city_id").distinct(), "city_id", "left_semi")
    return panel.join(w, ["city_id", "date"], "left")


def fill_weather_panel_scope(df: DataFrame, measures=MEASURES, tasks: int | None = None) -> DataFrame:
    """Forward fill within a city in (location_id, date) order, then backward fill over the
    whole table in that order, whatever the city.

    Rows with a null city are not forward filled. Level one fills each
    (city, location) series with windows; level two carries each location's
    last (or first) known value across locations of the city (or the table).
    The forward filled rows are written once, since the backward fill reads them several times.
    ``tasks`` is the number from ``tasks_for`` for the panel; a task sorts the rows of its series.
    """
    ms = list(measures)
    keyed = F.col("city_id").isNotNull()
    # Forward, level one: within each (city, location) series.
    w_ff = Window.partitionBy("city_id", "location_id").orderBy("date") \
        .rowsBetween(Window.unboundedPreceding, 0)
    ff = dealt(df, tasks, "city_id", "location_id").withColumns({f"__ff_{m}": F.when(keyed, F.last(m, ignorenulls=True).over(w_ff)) for m in ms})
    # Forward, level two: last known value of earlier locations of the same city.
    last_known = (df.filter(keyed).groupBy("city_id", "location_id")
                  .agg(*[F.max_by(F.col(m), F.when(F.col(m).isNotNull(), F.col("date"))).alias(f"__last_{m}")
                         for m in ms]))
    carried = previous_non_null(last_known, "location_id", [f"__last_{m}" for m in ms],
                                [f"__cin_{m}" for m in ms], partition_cols=["city_id"])
    carried = carried.select("city_id", "location_id", *[f"__cin_{m}" for m in ms])
    ff = ff.join(carried, ["city_id", "location_id"], "left")
    ff = ff.withColumns({m: F.when(keyed, F.coalesce(F.col(f"__ff_{m}"), F.col(f"__cin_{m}")))
                         .otherwise(F.col(m)) for m in ms})
    ff = materialize(ff.drop(*[f"__ff_{m}" for m in ms], *[f"__cin_{m}" for m in ms]), "forward-filled")
    # Backward, level one: the next known value within the location.
    w_bf = Window.partitionBy("location_id").orderBy(F.col("date").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    bf = dealt(ff, tasks, "location_id").withColumns({f"__bf_{m}": F.last(m, ignorenulls=True).over(w_bf) for m in ms})
    # Backward, level two: first known value of the following locations, table-wide.
    first_known = (ff.groupBy("location_id")
                   .agg(*[F.min_by(F.col(m), F.when(F.col(m).isNotNull(), F.col("date"))).alias(f"__first_{m}")
                          for m in ms]))
    nxt = previous_non_null(first_known, "location_id", [f"__first_{m}" for m in ms],
                            [f"__next_{m}" for m in ms], descending=True)
    nxt = nxt.select("location_id", *[f"__next_{m}" for m in ms])
    bf = bf.join(nxt, "location_id", "left")
    bf = bf.withColumns({m: F.coalesce(F.col(f"__bf_{m}"), F.col(f"__next_{m}")) for m in ms})
    return bf.drop(*[f"__bf_{m}" for m in ms], *[f"__next_{m}" for m in ms])


def fill_weather_city_scope(df: DataFrame, measures=MEASURES) -> DataFrame:
    """Fill each city's gaps from its own date series only: latest earlier known date,
    else earliest later one. Cities without any value and rows without a city stay null."""
    ms = list(measures)
    daily = (df.filter(F.col("city_id").isNotNull()).groupBy("city_id", "date")
             .agg(*[F.first(m, ignorenulls=True).alias(f"__d_{m}") for m in ms]))
    w_prev = Window.partitionBy("city_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    w_next = Window.partitionBy("city_id").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.withColumns({
        f"__f_{m}": F.coalesce(F.last(f"__d_{m}", ignorenulls=True).over(w_prev),
                               F.last(f"__d_{m}", ignorenulls=True).over(w_next)) for m in ms})
    daily = daily.select("city_id", "date", *[f"__f_{m}" for m in ms])
    out = df.join(daily, ["city_id", "date"], "left")
    out = out.withColumns({m: F.coalesce(F.col(m), F.col(f"__f_{m}")) for m in ms})
    return out.drop(*[f"__f_{m}" for m in ms])


def weather_flags(df: DataFrame, rain_mm: float = RAIN_MM, storm_mm: float = STORM_MM) -> DataFrame:
    """``temperature`` (mean, else max) and 0/1 rain and storm flags from precipitation."""
    p = F.col("precip_mm")
    return df.withColumns({
        "temperature": F.coalesce(F.col("temp_mean"), F.col("temp_max")),
        "rain_flag": F.when(p > rain_mm, 1).otherwise(0).cast("int"),
        "storm_flag": F.when(p > storm_mm, 1).otherwise(0).cast("int"),
    })


def weather_coverage(joined: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Per panel city: joined rows, rows with a mean temperature, date span and coverage."""
    agg = joined.filter(F.col("city_id").isNotNull()).groupBy("city_id").agg(
        F.count("*").alias("n_total"),
        F.count("temp_mean").alias("n_with_weather"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    pct = (F.lit(100.0) * F.col("n_with_weather") / F.col("n_total")).cast("double")
    return agg.withColumn("coverage_pct", pct).withColumn("low", F.col("coverage_pct") < threshold)


def dataset_counts(panel_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Rows, entities and cities of the raw panel and weather inputs."""
    p = panel_raw.agg(F.lit("panel").alias("source"), F.count("*").alias("n_rows"),
                      F.count_distinct("location_id").alias("n_entities"),
                      F.count_distinct("city_id").alias("n_cities"))
    w = weather_raw.agg(F.lit("weather").alias("source"), F.count("*").alias("n_rows"),
                        F.count_distinct(F.lower(F.regexp_replace("city", r"^\s+|\s+$", ""))).alias("n_entities"),
                        F.count_distinct("city_id").alias("n_cities"))
    return p.unionByName(w)


__all__ = ["MEASURES", "attach_weather", "fill_weather_panel_scope", "fill_weather_city_scope",
           "weather_flags", "weather_coverage", "dataset_counts"]
