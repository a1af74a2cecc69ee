"""The offline training table: clean telemetry, nearest weather and accident,
targets derived and repaired, and the analytics read from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (clamp, folded_location_key, normalize_alert_array, offline_risk_score,
                         parse_iso_timestamp, round_half_up, speed_level, speed_status)
from ._schema import maybe, maybe_number, weather_text
from .asof import nearest_asof_join
from .barrier import computed_once
from .observations import exact_mean

# Default tolerance of both nearest-time joins, in seconds.
JOIN_TOLERANCE_SECONDS = 300


def _nested_or_flat(raw: DataFrame, nested: str, flat: str, cast: str = "string") -> Column:
    return F.coalesce(maybe(raw, nested, cast), maybe(raw, flat, cast))


# What makes a row usable.
USABLE_BY = ("event_time", "speed_kmph", "latitude", "longitude")


def clean_vehicles(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Flattened, coerced telemetry without rows lacking a usable time, speed
    or position; adds the folded location key and re-typed alerts.

    Keeps the reported fields the consistency check and the targets need, or
    only `columns`; then nothing else is read or computed.
    """
    speed = maybe_number(raw, "speed_kmph")
    lat = F.coalesce(maybe_number(raw, "coordinates.latitude"), maybe_number(raw, "lat"))
    lng = F.coalesce(maybe_number(raw, "coordinates.longitude"), maybe_number(raw, "lng"))
    street = F.coalesce(_nested_or_flat(raw, "road.street", "road_name"), F.lit(""))
    district = F.coalesce(_nested_or_flat(raw, "road.district", "district"), F.lit(""))
    alerts = normalize_alert_array(F.col("alerts")) if "alerts" in raw.columns else F.array()
    flat = raw.select(
        "obs_id",
        maybe(raw, "vehicle_id").alias("vehicle_id"),
        parse_iso_timestamp(maybe(raw, "timestamp")).alias("event_time"),
        speed.alias("speed_kmph"), lat.alias("latitude"), lng.alias("longitude"),
        street.alias("street"), district.alias("district"),
        folded_location_key(district, street).alias("location_key"),
        F.transform(alerts, lambda a: a["alert_type"]).alias("alert_types"),
        weather_text(raw).alias("own_condition"),
        F.coalesce(maybe_number(raw, "weather_condition.temperature_celsius"),
                   maybe_number(raw, "weather_temp_c")).alias("own_temp_c"),
        F.coalesce(maybe_number(raw, "weather_condition.humidity_percentage"),
                   maybe_number(raw, "humidity_pct")).alias("own_humidity"),
        parse_iso_timestamp(maybe(raw, "estimated_time_of_arrival.eta")).alias("eta_time"),
        _nested_or_flat(raw, "traffic_status.estimated_delay_minutes", "estimated_delay",
                        "double").alias("reported_delay"),
        _nested_or_flat(raw, "traffic_status.congestion_level", "congestion_level").alias("reported_level"),
    )
    ok = (F.col("event_time").isNotNull() & F.col("speed_kmph").isNotNull() & ~F.isnan("speed_kmph")
          & F.col("latitude").isNotNull() & ~F.isnan("latitude")
          & F.col("longitude").isNotNull() & ~F.isnan("longitude")
          & F.col("speed_kmph").between(0, 180)
          & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))
    if columns:
        flat = flat.select(*[c for c in flat.columns if c in columns or c in USABLE_BY])
    # parse once, then filter on the parsed values
    clean = computed_once(flat).filter(ok)
    return clean.select(*columns) if columns else clean


# Published columns, and those that the training table is made of.
CLEAN_COLUMNS = ("obs_id", "vehicle_id", "event_time", "speed_kmph", "latitude", "longitude",
                 "street", "district", "location_key", "alert_types")
TRAINING_INPUTS = (*CLEAN_COLUMNS[:-1], "own_condition", "own_temp_c", "own_humidity", "eta_time",
                   "reported_delay", "reported_level")

# Consistency reasons, in the order they are reported.
CONSISTENCY_REASONS = ("speed", "time", "eta", "delay", "level")


def consistency_flags(clean: DataFrame) -> DataFrame:
    """Per clean row, the reasons its reported values contradict each other."""
    s = F.col("speed_kmph")
    level = F.col("reported_level")
    checks = [
        s.isNull() | F.isnan(s) | (s < 0) | (s > 180),
        F.col("event_time").isNull(),
        F.coalesce(F.col("eta_time") < F.col("event_time"), F.lit(False)),
        F.coalesce(F.col("reported_delay") < 0, F.lit(False)),
        F.coalesce((F.trim(level) != "") & (level != speed_level(s)), F.lit(False)),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, CONSISTENCY_REASONS)]))
    return clean.select("*", reasons.alias("reasons")).withColumn("flagged", F.size("reasons") > 0)


class ConsistencyError(ValueError):
    pass


def enforce_consistency(clean: DataFrame, strict: bool = True) -> DataFrame:
    """Strict: fail with the flagged count if any row is flagged (runs a job).
    Otherwise pass on only the unflagged rows."""
    flagged = consistency_flags(clean)
    if strict:
        bad = flagged.filter("flagged").count()
        if bad:
            raise ConsistencyError(f"raw record consistency issues: {bad} rows flagged")
        return clean
    return flagged.filter(~F.col("flagged")).drop("reasons", "flagged")


def join_weather(clean: DataFrame, hourly: DataFrame,
                 tolerance_seconds: float = JOIN_TOLERANCE_SECONDS) -> DataFrame:
    """Each clean row with the nearest weather hour within the tolerance."""
    return nearest_asof_join(clean, hourly, "event_time", "weather_time", tolerance_seconds,
                             right_id="doc_id", right_cols=["temp_c", "humidity", "conditions"],
                             match="weather")


def join_accidents(clean: DataFrame, accidents: DataFrame,
                   tolerance_seconds: float = JOIN_TOLERANCE_SECONDS) -> DataFrame:
    """Each clean row with the nearest accident on the same folded location."""
    return nearest_asof_join(clean, accidents, "event_time", "accident_time", tolerance_seconds,
                             right_id="report_id",
                             right_cols=["severity", "congestion_km", "number_of_vehicles", "description"],
                             keys=[("location_key", "location_key")], match="accident")


def accident_fields(joined: DataFrame) -> DataFrame:
    """Flatten the accident match: zeros and '' when nothing matched."""
    a = F.col("accident")
    sev = F.coalesce(a["severity"], F.lit(0)).cast("int")
    return joined.select(
        "*",
        a["report_id"].alias("report_id"),
        sev.alias("accident_severity"),
        F.coalesce(a["congestion_km"], F.lit(0.0)).alias("accident_km"),
        F.coalesce(a["number_of_vehicles"], F.lit(0)).cast("int").alias("accident_vehicles"),
        F.coalesce(a["description"], F.lit("")).alias("accident_description"),
        F.when(sev > 0, "exact").otherwise("none").alias("match_level"))


def derive_targets(joined: DataFrame) -> DataFrame:
    """Targets of the training table, then the repairs that make them agree.

    Weather is the joined hour, else the row's own reading.
    """
    w = F.col("weather")
    speed = F.col("speed_kmph")
    sev = F.col("accident_severity").cast("double")
    km = F.col("accident_km")
    condition = F.coalesce(w["conditions"], F.col("own_condition"))
    humidity = F.coalesce(w["humidity"], F.col("own_humidity"))
    minutes_to_eta = (F.unix_micros("eta_time") - F.unix_micros("event_time")) / F.lit(60_000_000.0)
    delay = round_half_up(clamp(F.greatest(F.lit(0.0), F.lit(40.0) - speed) / 40 * 15
                                + 1.5 * sev + 1.2 * km, 0.0, 120.0), 1)
    with_base = joined.select(
        "*",
        condition.alias("weather_used"),
        F.coalesce(w["temp_c"], F.col("own_temp_c")).alias("temp_used"),
        humidity.alias("humidity_used"),
        speed_level(speed).alias("congestion_level"),
        F.when(speed < 20, 1).otherwise(0).alias("congestion_flag"),
        speed_status(speed).alias("status"),
        offline_risk_score(speed, condition, humidity, sev, km).alias("risk_score"),
        delay.alias("delay_minutes"),
    )
    travel = F.when(minutes_to_eta.isNotNull() & (minutes_to_eta >= 0), round_half_up(minutes_to_eta, 1)) \
        .otherwise(round_half_up(12 + 1.6 * km + F.col("delay_minutes"), 1))
    travel = clamp(travel, 1.0, 240.0)
    return enforce_targets(with_base.select("*", travel.alias("travel_minutes"), travel.alias("eta_minutes")))


def enforce_targets(df: DataFrame) -> DataFrame:
    """Repair targets: delay >= 0, travel >= delay + 1, ETA >= travel."""
    delay = round_half_up(F.greatest(F.lit(0.0), F.coalesce(F.col("delay_minutes"), F.lit(0.0))), 1)
    travel = clamp(F.coalesce(F.col("travel_minutes"), delay + 12), 1.0, 240.0)
    eta = clamp(F.coalesce(F.col("eta_minutes"), travel), 1.0, 240.0)
    travel2 = round_half_up(F.greatest(travel, delay + 1), 1)
    eta2 = round_half_up(F.greatest(eta, travel2), 1)
    return (df.withColumn("delay_minutes", delay)
            .withColumn("travel_minutes", travel2)
            .withColumn("eta_minutes", eta2))


def build_unified(raw: DataFrame, hourly: DataFrame, accidents: DataFrame,
                  tolerance_seconds: float = JOIN_TOLERANCE_SECONDS,
                  consistency: str = "keep") -> DataFrame:
    """Clean -> (optional consistency gate) -> weather join -> accident join -> targets.

    `consistency` is 'keep' (no gate), 'drop' (drop flagged rows) or
    'strict' (fail if any row is flagged).
    """
    clean = clean_vehicles(raw, TRAINING_INPUTS)
    if consistency == "drop":
        clean = enforce_consistency(clean, strict=False)
    elif consistency == "strict":
        clean = enforce_consistency(clean, strict=True)
    joined = join_accidents(join_weather(clean, hourly, tolerance_seconds), accidents, tolerance_seconds)
    return derive_targets(accident_fields(joined))


# Columns of the saved training table.
UNIFIED_COLUMNS = (
    "obs_id", "vehicle_id", "event_time", "speed_kmph", "latitude", "longitude", "street",
    "district", "location_key", "weather_used", "temp_used", "humidity_used", "report_id",
    "accident_severity", "accident_km", "accident_vehicles", "match_level", "congestion_level",
    "congestion_flag", "status", "risk_score", "delay_minutes", "travel_minutes", "eta_minutes",
)


def traffic_by_hour(unified: DataFrame) -> DataFrame:
    return unified.groupBy(F.hour("event_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        round_half_up(exact_mean("speed_kmph", 6), 2).alias("avg_speed"),
        round_half_up(exact_mean("risk_score", 2), 2).alias("avg_risk"))


def accident_vs_delay(unified: DataFrame) -> DataFrame:
    return unified.groupBy(F.col("accident_severity").cast("int").alias("accident_severity")).agg(
        F.count(F.lit(1)).alias("rows"),
        round_half_up(exact_mean("delay_minutes", 1), 2).alias("avg_delay"))


def peak_hour(by_hour: DataFrame) -> DataFrame:
    best = by_hour.agg(F.max_by(F.struct("hour", "events"),
                                F.struct(F.col("events"), -F.col("hour"))).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(F.col("b.hour").alias("hour"),
                                                      F.col("b.events").alias("events"))


def congestion_hotspots(unified: DataFrame, k: int = 10) -> DataFrame:
    from pyspark.sql import Window
    g = (unified.filter(F.col("status") == "congested").groupBy("location_key")
         .agg(F.count(F.lit(1)).alias("congested"),
              round_half_up(exact_mean("risk_score", 2), 2).alias("avg_risk")))
    w = Window.orderBy(F.desc("congested"), F.asc("location_key"))
    return (g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("rank", "location_key", "congested", "avg_risk"))


def accident_hotspots(clean: DataFrame, accidents: DataFrame) -> DataFrame:
    """Folded locations with both congested observations and accidents."""
    from pyspark.sql import Window
    cong = (clean.filter(F.col("speed_kmph") < 20).groupBy("location_key")
            .agg(F.count(F.lit(1)).alias("congested")))
    acc = accidents.groupBy("location_key").agg(F.count(F.lit(1)).alias("accidents"),
                                                F.avg("severity").alias("mean_severity"))
    both = cong.join(acc, "location_key")
    w = Window.orderBy(F.desc("congested"), F.desc("accidents"), F.asc("location_key"))
    return both.select(F.row_number().over(w).cast("bigint").alias("rank"), "location_key",
                       "congested", "accidents", "mean_severity")


def weather_congestion_impact(unified: DataFrame) -> DataFrame:
    cond = F.lower(F.trim(F.coalesce(F.col("weather_used"), F.lit("Unknown"))))
    return unified.groupBy(cond.alias("condition")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(F.col("congestion_flag").cast("double")).alias("congestion_rate"),
        F.avg("speed_kmph").alias("avg_speed"),
        F.avg("delay_minutes").alias("avg_delay"))


def daily_targets(table: DataFrame) -> DataFrame:
    """Observations, congested ones and mean delay and travel time for each UTC date."""
    return table.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("observations"), F.count_if(F.col("congestion_flag") == 1).alias("congested"),
        exact_mean("delay_minutes", 1).alias("avg_delay"), exact_mean("travel_minutes", 1).alias("avg_travel"))
