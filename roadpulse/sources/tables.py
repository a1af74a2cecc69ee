"""Readers for the landed traffic tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The traffic datasets a deployment lands, by name.
TABLE_NAMES = (
    "vehicle_obs", "road_events", "live_ingest", "road_history", "accident_reports",
    "weather_feed", "road_catalog", "trip_requests", "subscriptions", "load_manifest",
    "raw_json_files",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` below `root`. Filters and projections applied later
    are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(root, name))
