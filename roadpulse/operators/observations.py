"""Flat scored observations (`obs`), the road snapshot and the fleet counters.

`normalize_observations` is one narrow projection over landed nested telemetry:
no shuffle, and it runs the same on a batch or a stream. The snapshot and all
counters are hash aggregates with map-side partial aggregation, so a road or a
district that holds a large share of all rows never lands in one task whole.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (or_number, or_text, parse_iso_timestamp, risk_score, round_half_up,
                         speed_status)
from ..session import materialize
from ._schema import maybe, maybe_number, weather_text
from .barrier import computed_once

# Columns of the obs table, in order.
OBS_COLUMNS = (
    "obs_id", "source_file", "road_id", "location_key", "road_name", "district", "lat", "lng",
    "avg_speed", "speed", "vehicle_count", "vehicle_id", "vehicle_type", "fuel_level",
    "passenger_count", "status", "congestion_level", "estimated_delay", "risk_score",
    "weather_condition", "weather_temp_c", "humidity_pct", "accident_severity", "congestion_km",
    "has_speeding_alert", "has_low_fuel_alert", "alert_count", "event_time", "updated_at",
)


def as_timestamp(value) -> Column:
    """A literal instant from a datetime or ISO text (naive values are UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp")


def normalize_observations(raw: DataFrame, as_of, compute_once: bool = True) -> DataFrame:
    """Landed nested telemetry -> one flat scored row per record.

    Every field is the nested value, else the flat alias, else a default, with
    Python's `or` meaning (null, NaN, 0 and '' fall through). Status and risk
    are computed on the unrounded speed. No range checks happen here.

    `compute_once` evaluates the flattened fields once per row before scoring
    (best when most columns are used); consumers of a few columns pass False
    so that Catalyst prunes the scan to the fields they need.
    """
    now = as_timestamp(as_of)
    speed = or_number(maybe_number(raw, "speed_kmph"), default=0.0)
    road_name = or_text(maybe(raw, "road.street"), maybe(raw, "road_name"), default="")
    district = or_text(maybe(raw, "road.district"), maybe(raw, "district"), default="")
    humidity = or_number(maybe_number(raw, "weather_condition.humidity_percentage"),
                         maybe_number(raw, "humidity_pct"), default=0.0)
    condition = or_text(weather_text(raw), default="Unknown")
    severity = or_number(maybe_number(raw, "accident_severity"), default=0.0)
    km = or_number(maybe_number(raw, "congestion_km"), default=0.0)
    has_alerts = "alerts" in raw.columns

    flat = raw.select(
        maybe(raw, "obs_id", "bigint").alias("obs_id"),
        maybe(raw, "source_file", "string").alias("source_file"),
        maybe(raw, "road_id", "string").alias("_road_id"),
        road_name.alias("road_name"),
        district.alias("district"),
        or_number(maybe_number(raw, "coordinates.latitude"), maybe_number(raw, "lat"),
                  default=0.0).alias("lat"),
        or_number(maybe_number(raw, "coordinates.longitude"), maybe_number(raw, "lng"),
                  default=0.0).alias("lng"),
        speed.alias("speed"),
        or_number(maybe_number(raw, "vehicle_count"), maybe_number(raw, "passenger_count"),
                  default=0).cast("int").alias("vehicle_count"),
        maybe(raw, "vehicle_id", "string").alias("vehicle_id"),
        or_text(maybe(raw, "vehicle_type", "string"), default="Unknown").alias("vehicle_type"),
        round_half_up(or_number(maybe_number(raw, "fuel_level_percentage"),
                                maybe_number(raw, "fuel_level"), default=0.0), 1).alias("fuel_level"),
        F.coalesce(maybe(raw, "passenger_count", "int"), F.lit(0)).alias("passenger_count"),
        or_text(maybe(raw, "traffic_status.congestion_level", "string"),
                maybe(raw, "congestion_level", "string"), default="Low").alias("congestion_level"),
        round_half_up(or_number(maybe_number(raw, "traffic_status.estimated_delay_minutes"),
                                maybe_number(raw, "estimated_delay"), default=0.0),
                      1).alias("estimated_delay"),
        condition.alias("weather_condition"),
        or_number(maybe_number(raw, "weather_condition.temperature_celsius"),
                  maybe_number(raw, "weather_temp_c"), default=0.0).alias("weather_temp_c"),
        humidity.alias("humidity_pct"),
        severity.alias("accident_severity"),
        km.alias("congestion_km"),
        # `alerts.type` lets the scan read only the alert types, not the long descriptions
        (F.coalesce(F.array_contains(F.col("alerts.type"), "Speeding"), F.lit(False))
         if has_alerts else F.lit(False)).alias("has_speeding_alert"),
        (F.coalesce(F.array_contains(F.col("alerts.type"), "Low Fuel"), F.lit(False))
         if has_alerts else F.lit(False)).alias("has_low_fuel_alert"),
        (F.coalesce(F.size(F.col("alerts.type")), F.lit(0)) if has_alerts else F.lit(0))
        .cast("int").alias("alert_count"),
        F.coalesce(parse_iso_timestamp(maybe(raw, "timestamp", "string")), now).alias("event_time"),
        now.alias("updated_at"),
    )
    location_key = F.lower(F.concat(F.col("district"), F.lit(":"), F.col("road_name")))
    if compute_once:
        # the flattened fields feed several scores each: compute them once per row
        flat = computed_once(flat)
    return flat.select(
        "obs_id", "source_file",
        or_text(F.col("_road_id"), location_key).alias("road_id"),
        location_key.alias("location_key"),
        "road_name", "district", "lat", "lng",
        round_half_up(F.col("speed"), 2).alias("avg_speed"),
        "speed", "vehicle_count", "vehicle_id", "vehicle_type", "fuel_level", "passenger_count",
        speed_status(F.col("speed")).alias("status"),
        "congestion_level", "estimated_delay",
        risk_score(F.col("speed"), F.col("weather_condition"), F.col("humidity_pct"),
                   F.col("accident_severity"), F.col("congestion_km")).alias("risk_score"),
        "weather_condition", "weather_temp_c", "humidity_pct", "accident_severity",
        "congestion_km", "has_speeding_alert", "has_low_fuel_alert", "alert_count",
        "event_time", "updated_at",
    )


def latest_road_state(obs: DataFrame, key: str = "road_id",
                      order: tuple = ("event_time", "obs_id"), stored: bool = False) -> DataFrame:
    """The newest observation per road: greatest (event_time, obs_id).

    Single pass (default): `max_by` is an ordinary aggregate, so each task
    keeps one candidate per road and only those cross the shuffle, however hot
    a road is. With `stored` (an input that is cheap to read twice, such as
    the stored obs table): a hash aggregate finds each road's newest time, a
    join with that one-row-per-road table keeps only the rows at it, and
    `max_by` breaks ties on that small remainder, so no row is sorted.
    """
    others = [c for c in obs.columns if c != key]
    rows = obs
    if stored:
        first = order[0]
        newest = obs.groupBy(key).agg(F.max(first).alias("_newest"))
        rows = obs.join(newest, key).filter(F.col(first).eqNullSafe(F.col("_newest"))).drop("_newest")
    picked = rows.groupBy(key).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in others])


# Room for every 64-bit id between two microseconds; a missing id is the least one.
ID_SPAN = 2 * 10 ** 19
NO_ID = -2 ** 63


def road_snapshot(raw: DataFrame, as_of) -> DataFrame:
    """The newest observation per road, straight from landed telemetry.

    A first scan reads only what tells the road, time and id, and finds each
    road's newest id as the greatest number made of both, which is a hash
    aggregate. That table (one row per road) is written, so Spark knows its size
    and broadcasts it if it is small. The second scan flattens and scores only
    the rows it names, and reads only the columns the caller uses.
    """
    if "obs_id" not in raw.columns:
        return latest_road_state(normalize_observations(raw, as_of))
    keys = normalize_observations(raw, as_of, compute_once=False).select(
        "road_id", F.unix_micros("event_time").cast("decimal(18,0)").alias("at"),
        F.coalesce("obs_id", F.lit(NO_ID)).cast("decimal(19,0)").alias("id"))
    span, half = F.lit(Decimal(ID_SPAN)), F.lit(Decimal(ID_SPAN // 2))
    newest = keys.groupBy("road_id").agg(F.max(F.col("at") * span + F.col("id")).alias("newest"))
    newest = materialize(newest.select((F.pmod(F.col("newest") + half, span) - half).cast("bigint").alias("_newest")),
                         "newest-ids")
    rows = raw.join(newest, F.coalesce(raw["obs_id"].cast("bigint"), F.lit(NO_ID)) == newest["_newest"], "left_semi")
    # an id that occurs more than once brings older rows along
    order = Window.partitionBy("road_id").orderBy(F.desc("event_time"), F.desc("obs_id"))
    return (normalize_observations(rows, as_of, compute_once=False)
            .withColumn("_age", F.row_number().over(order)).filter("_age = 1").drop("_age"))


def exact_sum(c, scale: int) -> Column:
    """Sum of values that carry `scale` decimals, through decimals, so the
    result does not depend on the order in which partitions are combined."""
    return F.sum(F.col(c).cast(f"decimal(38,{scale})")).cast("double")


def exact_mean(c, scale: int) -> Column:
    """Mean of values that carry `scale` decimals: an exact decimal sum divided
    once in doubles, so ties on a rounding half do not depend on row order."""
    x = F.col(c) if isinstance(c, str) else c
    return F.sum(x.cast(f"decimal(38,{scale})")).cast("double") / F.count(x)


def road_counters(obs: DataFrame) -> DataFrame:
    """Additive counters per road name (road_name or road_id), across districts."""
    name = or_text(F.col("road_name"), F.col("road_id"), default="")
    return (obs.groupBy(name.alias("name")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("congestion_level") == "High").alias("high"),
        exact_sum("estimated_delay", 1).alias("delay_sum"),
        exact_sum("risk_score", 2).alias("risk_sum"),
        F.count_if(F.col("has_speeding_alert")).alias("speeding"),
    ))


def _blank_to(c: Column, default: str) -> Column:
    return F.when(F.coalesce(F.trim(c), F.lit("")) == "", F.lit(default)).otherwise(c)


def _pair(dimension: str, value: Column) -> Column:
    return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"))


def category_counts(obs: DataFrame, *by: str) -> DataFrame:
    """Counts and shares per (dimension, value) for five dimensions in one pass.

    Each row is expanded into its five (dimension, value) pairs and counted
    with partial aggregation. With `by`, the counts are kept apart by these
    columns and have no shares.
    """
    pairs = F.array(
        _pair("vehicle_type", _blank_to(F.col("vehicle_type"), "Unknown")),
        _pair("congestion_level", _blank_to(F.col("congestion_level"), "Low")),
        _pair("weather", _blank_to(F.col("weather_condition"), "Unknown")),
        _pair("district", _blank_to(F.col("district"), "Unknown")),
        _pair("street", _blank_to(F.col("road_name"), "Unknown")),
    )
    counts = (obs.select(*by, F.inline(pairs)).groupBy(*by, "dimension", "value")
              .agg(F.count(F.lit(1)).alias("count")))
    return counts if by else category_shares(counts)


def category_shares(counts: DataFrame) -> DataFrame:
    """Each value's share of its dimension, by a window over the small table of counts."""
    total = F.sum("count").over(Window.partitionBy("dimension"))
    return counts.select("dimension", "value", "count",
                         round_half_up(F.lit(100.0) * F.col("count") / total, 1).alias("pct"))


# Fuel bands, left-closed, in display order.
FUEL_BANDS = ("0-20%", "20-40%", "40-60%", "60-80%", "80-100%")


def fuel_distribution(obs: DataFrame) -> DataFrame:
    f = F.col("fuel_level")
    band = (F.when(f < 20, FUEL_BANDS[0]).when(f < 40, FUEL_BANDS[1]).when(f < 60, FUEL_BANDS[2])
            .when(f < 80, FUEL_BANDS[3]).otherwise(FUEL_BANDS[4]))
    counts = obs.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("observations"))
    spark = obs.sparkSession
    bands = spark.createDataFrame([(b, i) for i, b in enumerate(FUEL_BANDS)], "band string, pos int")
    return (bands.join(F.broadcast(counts), "band", "left")
            .select("band", F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations")))


def speeding_by_vehicle_type(obs: DataFrame) -> DataFrame:
    vtype = _blank_to(F.col("vehicle_type"), "Unknown")
    return (obs.filter(F.col("has_speeding_alert")).groupBy(vtype.alias("vehicle_type"))
            .agg(F.count(F.lit(1)).alias("speeding")))


def fleet_totals(obs: DataFrame) -> DataFrame:
    """One row of fleet-wide counters over all observations."""
    fuel = F.col("fuel_level")
    return obs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.col("passenger_count").cast("bigint")), F.lit(0)).alias("passengers"),
        F.count_if(F.col("has_speeding_alert")).alias("speeding_alerts"),
        F.count_if(F.col("has_low_fuel_alert")).alias("low_fuel_alerts"),
        round_half_up(exact_mean("avg_speed", 2), 2).alias("avg_speed"),
        round_half_up(exact_mean(F.when(fuel > 0, fuel), 1), 1).alias("avg_fuel"),
        F.count_distinct(F.col("road_id")).alias("roads"),
        F.count_distinct(F.when(F.col("road_name") != "", F.col("road_name"))).alias("streets"),
        F.count_distinct(F.when(F.col("district") != "", F.col("district"))).alias("districts"),
    )
