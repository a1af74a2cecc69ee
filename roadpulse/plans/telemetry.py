"""Queries over raw telemetry: medallion layers, gold aggregates, explorer
views and the data-quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import explorer as ex
from ..operators import medallion as md
from ..session import fresh_work_dir
from ..sources.stores import write_medallion
from .common import DEFAULT_AS_OF, table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "vehicle_obs")


def _silver(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return md.silver(md.bronze(_raw(spark, root), as_of))


def medallion_silver(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the bronze, silver and gold tables to a new folder. Returns the silver
    rows: parsed, flattened telemetry with date, hour and alert flags."""
    folder = fresh_work_dir(spark, "medallion")
    write_medallion(_raw(spark, root), folder, as_of)
    return spark.read.parquet(f"{folder}/silver").select(*md.SILVER_COLUMNS)


def gold_kpi(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return md.gold_kpi(_silver(spark, root, as_of), as_of)


def gold_district(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return md.gold_district(_silver(spark, root, as_of))


def gold_vehicle_type(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return md.gold_vehicle_type(_silver(spark, root, as_of))


def gold_hourly(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return md.gold_hourly(_silver(spark, root, as_of))


def gold_speed_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return md.gold_speed_distribution(_silver(spark, root, as_of))


def distinct_vehicles_approx(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return md.distinct_vehicles_approx(_silver(spark, root, as_of))


def filter_observations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, vehicle_type=None,
                        district=None, min_speed=None, max_speed=None) -> DataFrame:
    return ex.filter_observations(_silver(spark, root, as_of), vehicle_type, district,
                                  min_speed, max_speed)


def raw_summary(spark: SparkSession, root: str) -> DataFrame:
    return ex.raw_summary(_raw(spark, root))


def hourly_flow(spark: SparkSession, root: str) -> DataFrame:
    return ex.hourly_flow(_raw(spark, root))


def speed_buckets(spark: SparkSession, root: str) -> DataFrame:
    return ex.speed_buckets(_raw(spark, root))


def search_vehicles(spark: SparkSession, root: str, search: str = "", vehicle_type=None,
                    district=None, limit: int = 100) -> DataFrame:
    return ex.search_vehicles(_raw(spark, root), search, vehicle_type, district, limit)


def vehicle_map_points(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    return ex.vehicle_map_points(_raw(spark, root), limit)


def union_vehicle_files(spark: SparkSession, root: str, max_rows: int | None = None) -> DataFrame:
    return ex.union_vehicle_files(_raw(spark, root), max_rows)


def normalize_alerts(spark: SparkSession, root: str) -> DataFrame:
    return ex.normalize_alerts(_raw(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return ex.quality_report(_raw(spark, root))
