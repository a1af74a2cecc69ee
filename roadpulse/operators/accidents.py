"""Accident reports: cleaning, headline figures, breakdowns and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import folded_location_key, hour_in_zone, or_number, or_text, parse_iso_timestamp, round_half_up
from .explorer import _zero_filled


def clean_accidents(accidents: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Reports whose time parses, with defaults and the folded location key."""
    t = parse_iso_timestamp(F.col("accident_time"), source_zone)
    road = or_text(F.col("road_name"), default="")
    district = or_text(F.col("district"), default="")
    return accidents.select(
        "report_id", t.alias("accident_time"),
        or_number(F.col("accident_severity"), default=0).cast("int").alias("severity"),
        or_number(F.col("congestion_km").cast("double"), default=0.0).alias("congestion_km"),
        F.col("number_of_vehicles").cast("int").alias("number_of_vehicles"),
        road.alias("road_name"), district.alias("district"),
        folded_location_key(district, road).alias("location_key"),
        F.col("description"),
    ).filter(F.col("accident_time").isNotNull())


def accident_totals(accidents: DataFrame) -> DataFrame:
    km = F.coalesce(F.col("congestion_km").cast("double"), F.lit(0.0))
    sev = F.col("accident_severity")
    agg = accidents.agg(
        F.count(F.lit(1)).alias("accidents"),
        F.sum(km).alias("_km"),
        F.avg(sev).alias("_sev"),
        F.count_if(sev >= 4).alias("severe"))
    return agg.select(
        "accidents",
        round_half_up(F.coalesce(F.col("_km"), F.lit(0.0)), 2).alias("total_km"),
        round_half_up(F.when(F.col("accidents") > 0, F.col("_km") / F.col("accidents"))
                      .otherwise(F.lit(0.0)), 2).alias("avg_km"),
        round_half_up(F.col("_sev"), 1).alias("avg_severity"),
        "severe")


def accidents_by_district(accidents: DataFrame) -> DataFrame:
    district = or_text(F.col("district"), default="Unknown")
    counts = accidents.groupBy(district.alias("district")).agg(F.count(F.lit(1)).alias("accidents"))
    w = Window.orderBy(F.desc("accidents"), F.asc("district"))
    return counts.select("district", "accidents", F.row_number().over(w).cast("bigint").alias("rank"))


def accidents_by_severity(accidents: DataFrame) -> DataFrame:
    counts = (accidents.filter(F.col("accident_severity").between(1, 5))
              .groupBy(F.col("accident_severity").cast("int").alias("severity"))
              .agg(F.count(F.lit(1)).alias("accidents")))
    return _zero_filled(counts, "severity", [1, 2, 3, 4, 5], "accidents") \
        .select(F.col("severity").cast("int"), "accidents")


def accidents_by_hour(accidents: DataFrame, source_zone: str = "UTC",
                      report_zone: str = "UTC") -> DataFrame:
    t = parse_iso_timestamp(F.col("accident_time"), source_zone)
    counts = (accidents.select(hour_in_zone(t, report_zone).alias("hour"))
              .filter(F.col("hour").isNotNull())
              .groupBy("hour").agg(F.count(F.lit(1)).alias("accidents")))
    return _zero_filled(counts, "hour", list(range(24)), "accidents") \
        .select(F.col("hour").cast("int"), "accidents")


def accident_vehicle_types(accidents: DataFrame) -> DataFrame:
    v = accidents.select(F.explode("vehicles_involved").alias("v"))
    return (v.groupBy(F.coalesce(F.col("v.vehicle_type"), F.lit("Unknown")).alias("vehicle_type"))
            .agg(F.count(F.lit(1)).alias("vehicles")))


def filter_accidents(accidents: DataFrame, district: str = "", severity: int | None = None,
                     limit: int = 100) -> DataFrame:
    """The first `limit` matches by report id, each carrying the match count.

    The count is a scalar subquery, evaluated once as its own aggregate.
    """
    out = accidents
    if district:
        out = out.filter(F.coalesce(F.lower(F.col("district")).contains(district.lower()), F.lit(False)))
    if severity is not None:
        out = out.filter(F.col("accident_severity") == F.lit(int(severity)))
    matches = out.agg(F.count(F.lit(1))).scalar()
    return (out.orderBy("report_id").limit(limit)
            .select("report_id", "road_name", "district", "accident_severity", "accident_time",
                    matches.cast("bigint").alias("matches")))
