"""Per-file summaries of stored observations, and what they add up to.

Snapshot and counters are kept for each landed file. Those of all current files
together make the fleet's, so a new file is added, and a dropped one taken off,
without reading any other observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import or_text
from .observations import category_counts, category_shares, latest_road_state

SNAPSHOT_COLUMNS = (
    "road_id", "obs_id", "location_key", "road_name", "district", "lat", "lng", "avg_speed", "vehicle_count", "fuel_level",
    "status", "congestion_level", "estimated_delay", "risk_score", "weather_condition", "has_speeding_alert",
    "has_low_fuel_alert", "event_time")
COUNTERS = ("observations", "high", "delay_sum", "risk_sum", "speeding")


def roads_by_file(obs: DataFrame) -> DataFrame:
    """Each road's newest observation in each file."""
    newest = F.max_by(F.struct(*SNAPSHOT_COLUMNS), F.struct("event_time", "obs_id")).alias("newest")
    return obs.groupBy("source_file", "road_id").agg(newest).select("source_file", "newest.*")


def counters_by_file(obs: DataFrame) -> DataFrame:
    """Counters of each road name in each file; sums stay exact decimals."""
    return obs.groupBy("source_file", or_text(F.col("road_name"), F.col("road_id"), default="").alias("name")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("congestion_level") == "High").alias("high"),
        F.sum(F.col("estimated_delay").cast("decimal(20,1)")).alias("delay_sum"),
        F.sum(F.col("risk_score").cast("decimal(20,2)")).alias("risk_sum"),
        F.count_if(F.col("has_speeding_alert")).alias("speeding"))


def categories_by_file(obs: DataFrame) -> DataFrame:
    """Observations of each (dimension, value) in each file."""
    return category_counts(obs, "source_file")


# Table name, how a file's part of it is made, and how the parts of all files are merged.
SUMMARIES = {
    "roads": (roads_by_file, lambda parts: latest_road_state(parts.drop("source_file"))),
    "road_counters": (counters_by_file, lambda parts: parts.groupBy("name").agg(
        *[F.sum(c).cast("double" if c.endswith("_sum") else "bigint").alias(c) for c in COUNTERS])),
    "category_counts": (categories_by_file, lambda parts: category_shares(
        parts.groupBy("dimension", "value").agg(F.sum("count").alias("count")))),
}
