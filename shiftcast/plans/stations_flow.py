"""Weather preparation: geocode panel cities, choose stations, build city weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftcast.operators import stations
from shiftcast.plans import ledger_flow
from shiftcast.session import materialize
from shiftcast.sources import stations as station_src
from shiftcast.sources.tables import read_table


def geocode_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.geocode_cities(ledger_flow.city_dictionary(spark, tables_dir),
                                   read_table(spark, tables_dir, "gazetteer"))


def flatten_station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_src.read_station_catalog(spark, tables_dir)


def station_valid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_src.station_valid_counts(read_table(spark, tables_dir, "station_daily"))


def canonical_station_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_src.canonical_station_daily(read_table(spark, tables_dir, "station_daily"))


def stations_within_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = stations.stations_within_radius(geocode_cities(spark, tables_dir), flatten_station_catalog(spark, tables_dir))
    return out.drop("city_name")


def stations_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = stations.stations_in_box(geocode_cities(spark, tables_dir), flatten_station_catalog(spark, tables_dir))
    return out.drop("city_name")


def _shortlist(cities: DataFrame, catalog: DataFrame) -> DataFrame:
    return stations.station_candidate_scores(stations.stations_within_radius(cities, catalog), stations.stations_in_box(cities, catalog))


def station_candidate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    cities = materialize(geocode_cities(spark, tables_dir), "geocoded-cities")
    return _shortlist(cities, flatten_station_catalog(spark, tables_dir)).select(
        "city_id", "tier", "step", "rank", "station_id", "score", "dist_km")


def apply_station_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.apply_station_overrides(ledger_flow.city_dictionary(spark, tables_dir),
                                            read_table(spark, tables_dir, "station_overrides"),
                                            station_valid_counts(spark, tables_dir))


def city_walk(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The geocoded cities and the stations that a search reaches for each, both written once."""
    dictionary = ledger_flow.city_dictionary(spark, tables_dir)
    cities = materialize(stations.geocode_cities(dictionary, read_table(spark, tables_dir, "gazetteer")), "geocoded-cities")
    counts = materialize(station_valid_counts(spark, tables_dir), "station-counts")
    pinned = stations.apply_station_overrides(cities.select("city_id", "city_name"), read_table(spark, tables_dir, "station_overrides"), counts)
    walk = stations.station_walk(cities, pinned, _shortlist(cities, flatten_station_catalog(spark, tables_dir)), counts)
    return cities, materialize(walk, "station-walk")


def select_city_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.select_city_stations(*city_walk(spark, tables_dir))


def build_city_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.city_weather(select_city_stations(spark, tables_dir), canonical_station_daily(spark, tables_dir))


def station_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    cities, walk = city_walk(spark, tables_dir)
    selection = stations.select_city_stations(cities, walk)
    return stations.station_report(cities, selection, stations.city_weather(selection, canonical_station_daily(spark, tables_dir)))


def station_switch_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each city's weather would change with the next best station."""
    cities, walk = city_walk(spark, tables_dir)
    pairs = materialize(stations.runner_up_stations(stations.select_city_stations(cities, walk), walk), "station-pairs")
    return stations.station_differences(pairs, materialize(canonical_station_daily(spark, tables_dir), "station-daily"))


def city_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.city_name_keys(read_table(spark, tables_dir, "locations"))
