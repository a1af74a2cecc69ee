"""Queries over landed telemetry: observations, the road snapshot, counters and
the road analytics built on them. Each takes a session and the folder that
holds the tables, and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import observations as ob
from ..operators import roads as rd
from .common import DEFAULT_AS_OF, observations, roads

# Output columns of the obs table as published.
OBS_OUTPUT = (
    "obs_id", "road_id", "location_key", "road_name", "district", "lat", "lng", "avg_speed",
    "vehicle_count", "vehicle_id", "vehicle_type", "fuel_level", "status", "congestion_level",
    "estimated_delay", "risk_score", "weather_condition", "has_speeding_alert",
    "has_low_fuel_alert", "event_time",
)


def load_observations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Flat scored observations, one per landed vehicle record."""
    return observations(spark, root, as_of).select(*OBS_OUTPUT)


def latest_road_state(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The current state of every road: its newest observation."""
    return roads(spark, root, as_of)


def road_counters(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ob.road_counters(observations(spark, root, as_of, narrow=True))


def category_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ob.category_counts(observations(spark, root, as_of, narrow=True))


def fuel_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ob.fuel_distribution(observations(spark, root, as_of, narrow=True))


def speeding_by_vehicle_type(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ob.speeding_by_vehicle_type(observations(spark, root, as_of, narrow=True))


def fleet_totals(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ob.fleet_totals(observations(spark, root, as_of, narrow=True))


def network_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rd.network_summary(roads(spark, root, as_of),
                              ob.fleet_totals(observations(spark, root, as_of, narrow=True)))


def road_risk_ranking(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 30) -> DataFrame:
    """Road names ranked by composite risk (the flagship report)."""
    obs = observations(spark, root, as_of, narrow=True)
    return rd.road_risk_ranking(roads(spark, root, as_of), ob.road_counters(obs), k)


def district_congestion(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    return rd.district_congestion(roads(spark, root, as_of), k)


def district_peak_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    return rd.district_peak_forecast(roads(spark, root, as_of), k)


def low_fuel_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    return rd.low_fuel_forecast(roads(spark, root, as_of), k)


def speed_anomalies(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 30) -> DataFrame:
    return rd.speed_anomalies(roads(spark, root, as_of), k)


def congested_roads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rd.congested_roads(roads(spark, root, as_of))


def road_directory(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rd.road_directory(roads(spark, root, as_of))


def rank_roads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, by: str = "speed_asc") -> DataFrame:
    return rd.rank_roads(roads(spark, root, as_of), by)


def search_roads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, query: str = "",
                 status: str = "all") -> DataFrame:
    return rd.search_roads(roads(spark, root, as_of), query, status)


def road_map_points(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rd.road_map_points(roads(spark, root, as_of))
