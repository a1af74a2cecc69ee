"""Shared inputs of the query plans: tables below a root folder, derived once
per plan as lazy DataFrames."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.observations import normalize_observations, road_snapshot
from ..session import checkpoint_root, prepare_session
from ..session import materialize as materialize_table
from ..sources.tables import read_table

# The clock of the landed data set: instants after every event in it. Rows
# whose time cannot be parsed take this time, as the loader's clock would.
DEFAULT_AS_OF = "2024-05-01T00:00:00Z"

# Snapshot columns, in order (one row per road id).
ROAD_COLUMNS = (
    "road_id", "obs_id", "location_key", "road_name", "district", "lat", "lng", "avg_speed",
    "vehicle_count", "fuel_level", "status", "congestion_level", "estimated_delay", "risk_score",
    "weather_condition", "has_speeding_alert", "has_low_fuel_alert", "event_time",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, name)


def observations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, narrow: bool = False) -> DataFrame:
    """Flat scored observations of every landed vehicle record. `narrow` marks
    a consumer of a few columns, whose scan is then pruned to them."""
    return normalize_observations(table(spark, root, "vehicle_obs"), as_of, compute_once=not narrow)


# Snapshot columns the route views read.
ROUTE_COLUMNS = ("road_id", "obs_id", "location_key", "road_name", "district", "lat", "lng", "avg_speed",
                 "status", "estimated_delay", "risk_score", "weather_condition", "event_time")


def roads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, materialize: bool = False,
          columns: tuple = ROAD_COLUMNS) -> DataFrame:
    """The road snapshot: the newest observation per road id.

    With `materialize`, the snapshot (one row per road) is written once to the
    checkpoint folder, for plans that read it several times; `columns` are then
    the ones it keeps.
    """
    snap = road_snapshot(table(spark, root, "vehicle_obs"), as_of).select(*columns)
    if materialize:
        snap = materialize_table(snap, "road-snapshot")
    return snap


def kept_for(spark: SparkSession, root: str, name: str) -> str:
    """The folder that keeps `name` for the tables below `root` from run to run."""
    digest = hashlib.sha1(os.path.abspath(root).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/roadpulse/stores/{name}-{digest}"
