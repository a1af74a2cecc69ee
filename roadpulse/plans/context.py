"""Queries over the context feeds: accident reports and weather documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import accidents as ac
from ..operators import weather as we
from .common import table


def clean_accidents(spark: SparkSession, root: str, source_zone: str = "UTC") -> DataFrame:
    return ac.clean_accidents(table(spark, root, "accident_reports"), source_zone)


def accident_totals(spark: SparkSession, root: str) -> DataFrame:
    return ac.accident_totals(table(spark, root, "accident_reports"))


def accidents_by_district(spark: SparkSession, root: str) -> DataFrame:
    return ac.accidents_by_district(table(spark, root, "accident_reports"))


def accidents_by_severity(spark: SparkSession, root: str) -> DataFrame:
    return ac.accidents_by_severity(table(spark, root, "accident_reports"))


def accidents_by_hour(spark: SparkSession, root: str, source_zone: str = "UTC",
                      report_zone: str = "UTC") -> DataFrame:
    return ac.accidents_by_hour(table(spark, root, "accident_reports"), source_zone, report_zone)


def accident_vehicle_types(spark: SparkSession, root: str) -> DataFrame:
    return ac.accident_vehicle_types(table(spark, root, "accident_reports"))


def filter_accidents(spark: SparkSession, root: str, district: str = "", severity=None,
                     limit: int = 100) -> DataFrame:
    return ac.filter_accidents(table(spark, root, "accident_reports"), district, severity, limit)


def weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    return we.weather_hourly(table(spark, root, "weather_feed"))


def weather_daily(spark: SparkSession, root: str) -> DataFrame:
    return we.weather_daily(table(spark, root, "weather_feed"))


def weather_for_day(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    return we.weather_for_day(we.weather_daily(table(spark, root, "weather_feed")), date)
