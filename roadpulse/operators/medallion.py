"""Bronze, silver and gold layers over raw nested telemetry.

Bronze stamps raw rows with their ingestion time; silver parses and flattens
them; gold holds the headline aggregates. All gold tables are single hash
aggregates over silver, so they share one scan when written together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse_iso_timestamp
from ._schema import maybe
from .observations import as_timestamp

SILVER_COLUMNS = (
    "obs_id", "vehicle_id", "vehicle_type", "speed_kmph", "fuel_level_percentage",
    "passenger_count", "street", "district", "latitude", "longitude", "congestion_level",
    "event_ts", "event_date", "event_hour", "alert_count", "has_speeding_alert",
    "has_fuel_alert", "ingestion_timestamp",
)


def bronze(raw: DataFrame, as_of) -> DataFrame:
    """Raw rows stamped with the time they were ingested."""
    return raw.withColumn("ingestion_timestamp", as_timestamp(as_of))


def silver(bronze_df: DataFrame) -> DataFrame:
    """Parsed and flattened rows with date, hour and alert flags.

    Fields are taken as stored in the nested structs; flags that would be null
    are false.
    """
    ts = parse_iso_timestamp(maybe(bronze_df, "timestamp", "string"))
    # `alerts.type` lets the scan read only the alert types, not the long descriptions
    alert_types = F.col("alerts.type")
    return bronze_df.select(
        maybe(bronze_df, "obs_id", "bigint").alias("obs_id"),
        maybe(bronze_df, "vehicle_id", "string").alias("vehicle_id"),
        maybe(bronze_df, "vehicle_type", "string").alias("vehicle_type"),
        maybe(bronze_df, "speed_kmph", "double").alias("speed_kmph"),
        maybe(bronze_df, "fuel_level_percentage", "int").alias("fuel_level_percentage"),
        maybe(bronze_df, "passenger_count", "int").alias("passenger_count"),
        maybe(bronze_df, "road.street", "string").alias("street"),
        maybe(bronze_df, "road.district", "string").alias("district"),
        maybe(bronze_df, "coordinates.latitude", "double").alias("latitude"),
        maybe(bronze_df, "coordinates.longitude", "double").alias("longitude"),
        maybe(bronze_df, "traffic_status.congestion_level", "string").alias("congestion_level"),
        ts.alias("event_ts"),
        F.to_date(ts).alias("event_date"),
        F.hour(ts).cast("int").alias("event_hour"),
        F.coalesce(F.size(alert_types), F.lit(0)).cast("int").alias("alert_count"),
        F.coalesce(F.array_contains(alert_types, "Speeding"), F.lit(False)).alias("has_speeding_alert"),
        F.coalesce(maybe(bronze_df, "fuel_level_percentage", "int") < 20, F.lit(False))
        .alias("has_fuel_alert"),
        F.col("ingestion_timestamp"),
    )


def _clean_speed() -> Column:
    s = F.col("speed_kmph")
    return F.when(~F.isnan(s), s)


def gold_kpi(silver_df: DataFrame, as_of) -> DataFrame:
    """Headline KPIs; recent vehicles are those seen since midnight UTC of the
    day before `as_of`."""
    since = F.date_sub(F.to_date(as_timestamp(as_of)), 1).cast("timestamp")
    return silver_df.agg(
        F.count("vehicle_id").alias("vehicle_rows"),
        F.avg(_clean_speed()).alias("avg_speed"),
        F.count_distinct(F.when(F.col("event_ts") >= since, F.col("vehicle_id"))).alias("recent_vehicles"),
        F.count_if(F.col("has_speeding_alert")).alias("speeding_alerts"),
        F.count_if(F.col("has_fuel_alert")).alias("fuel_alerts"),
    )


def gold_district(silver_df: DataFrame) -> DataFrame:
    return silver_df.groupBy("district").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(_clean_speed()).alias("avg_speed"),
        F.count_if(F.col("congestion_level") == "High").alias("high_congestion"))


def gold_vehicle_type(silver_df: DataFrame) -> DataFrame:
    return silver_df.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(_clean_speed()).alias("avg_speed"),
        F.avg("passenger_count").alias("avg_passengers"))


def gold_hourly(silver_df: DataFrame) -> DataFrame:
    return silver_df.groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(_clean_speed()).alias("avg_speed"))


# Left-closed gold speed bins; null and NaN speeds fall into the last one.
GOLD_SPEED_BINS = ("0-20", "20-40", "40-60", "60-80", "80+")


def gold_speed_distribution(silver_df: DataFrame) -> DataFrame:
    s = F.col("speed_kmph")
    b = GOLD_SPEED_BINS
    speed_bin = (F.when(s < 20, b[0]).when(s < 40, b[1]).when(s < 60, b[2])
                 .when(s < 80, b[3]).otherwise(b[4]))
    return silver_df.groupBy(speed_bin.alias("speed_bin")).agg(F.count(F.lit(1)).alias("observations"))


def distinct_vehicles_approx(silver_df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct vehicles per district and UTC day from HLL sketches, which are
    exact for small groups and within 5% for large ones."""
    return silver_df.filter((F.coalesce(F.col("vehicle_id"), F.lit("")) != "") & F.col("event_ts").isNotNull()) \
        .groupBy("district", "event_date").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", lg_config_k)).cast("bigint").alias("vehicles"),
            F.count(F.lit(1)).alias("observations"))
