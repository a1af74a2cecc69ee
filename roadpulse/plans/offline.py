"""Queries over the offline training table (clean telemetry joined to the
nearest weather hour and accident, with derived targets)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accident_impact as ai
from ..operators import accidents as ac
from ..operators import offline as off
from ..operators import weather as we
from .common import table


def _clean(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return off.clean_vehicles(table(spark, root, "vehicle_obs"), columns)


def _hourly(spark: SparkSession, root: str) -> DataFrame:
    return we.weather_hourly(table(spark, root, "weather_feed"))


def _accidents(spark: SparkSession, root: str) -> DataFrame:
    return ac.clean_accidents(table(spark, root, "accident_reports"))


def unified(spark: SparkSession, root: str, consistency: str = "keep") -> DataFrame:
    """The training table over every clean observation."""
    return off.build_unified(table(spark, root, "vehicle_obs"), _hourly(spark, root),
                             _accidents(spark, root), consistency=consistency)


def clean_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root, *off.CLEAN_COLUMNS)


def check_consistency(spark: SparkSession, root: str, strict: bool | None = None) -> DataFrame:
    """Why the reported values of each clean row contradict each other.

    With `strict` set, the rows pass a gate first: true fails if any row is flagged,
    false lets only the others through."""
    clean = _clean(spark, root, "obs_id", "event_time", "speed_kmph", "eta_time", "reported_delay", "reported_level")
    if strict is not None:
        clean = off.enforce_consistency(clean, strict)
    return off.consistency_flags(clean).select("obs_id", "flagged", "reasons")


def join_weather(spark: SparkSession, root: str) -> DataFrame:
    j = off.join_weather(_clean(spark, root, "obs_id", "event_time"), _hourly(spark, root))
    w = F.col("weather")
    return j.select("obs_id", w["weather_time"].alias("weather_time"), w["temp_c"].alias("temp_c"),
                    w["humidity"].alias("humidity"), w["conditions"].alias("conditions"))


def join_accidents(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean(spark, root, "obs_id", "event_time", "location_key")
    j = off.accident_fields(off.join_accidents(clean, _accidents(spark, root)))
    return j.select("obs_id", "report_id", "accident_severity",
                    F.col("accident_km").alias("congestion_km"),
                    F.col("accident_vehicles").alias("number_of_vehicles"),
                    F.col("accident_description").alias("description"), "match_level")


def derive_targets(spark: SparkSession, root: str) -> DataFrame:
    return unified(spark, root).select("obs_id", "congestion_level", "congestion_flag", "status",
                                       "risk_score", "delay_minutes", "travel_minutes", "eta_minutes")


def build_unified(spark: SparkSession, root: str) -> DataFrame:
    """The saved training table's rows (consistency-flagged rows dropped)."""
    return unified(spark, root, consistency="drop").select(*off.UNIFIED_COLUMNS)


def traffic_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return off.traffic_by_hour(unified(spark, root))


def accident_vs_delay(spark: SparkSession, root: str) -> DataFrame:
    return off.accident_vs_delay(unified(spark, root))


def peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return off.peak_hour(off.traffic_by_hour(unified(spark, root)))


def congestion_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return off.congestion_hotspots(unified(spark, root))


def accident_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return off.accident_hotspots(_clean(spark, root, "speed_kmph", "location_key"), _accidents(spark, root))


def _local_accidents(spark: SparkSession, root: str) -> DataFrame:
    """Accidents with times read as the city's own, which is how reports write them."""
    return ac.clean_accidents(table(spark, root, "accident_reports"), "+07:00")


def ahead_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean observations, weather hours and accidents, as a forecast reads them."""
    return _clean(spark, root, "obs_id", "event_time", "speed_kmph", "location_key"), _hourly(spark, root), _local_accidents(spark, root)


def accident_speed_impact(spark: SparkSession, root: str, span_seconds: int = 3600) -> DataFrame:
    """Mean speed where an accident happened, in the hour before and the hour after it."""
    clean = _clean(spark, root, "event_time", "speed_kmph", "location_key")
    return ai.speed_around_accidents(_local_accidents(spark, root), clean, span_seconds)


def accident_weather_join(spark: SparkSession, root: str) -> DataFrame:
    """Each accident with the weather hour nearest its time."""
    return ai.weather_at_accidents(_local_accidents(spark, root), _hourly(spark, root))


def weather_congestion_impact(spark: SparkSession, root: str) -> DataFrame:
    return off.weather_congestion_impact(unified(spark, root))
