"""Hourly and daily weather from nested weather documents (°F, mph, miles)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fahrenheit_to_celsius, miles_to_km, parse_iso_timestamp, round_half_up

# Local time of an hour entry: HH:MM:SS between 00:00:00 and 23:59:59.
HOUR_OF_DAY = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
# Offset of the feed's local times (the city's zone).
FEED_OFFSET = "+07:00"
# Fahrenheit used when neither the hour nor the day has a temperature.
DEFAULT_TEMP_F = 77.0


def weather_hourly(docs: DataFrame, offset: str = FEED_OFFSET) -> DataFrame:
    """One metric row per hour entry of every day of every document."""
    days = docs.select("doc_id", F.explode("days").alias("d"))
    hours = days.select("doc_id", "d", F.explode("d.hours").alias("h"))
    when = F.concat(F.col("d.datetime"), F.lit("T"), F.col("h.datetime"), F.lit(offset))
    ok = F.coalesce(F.col("h.datetime").rlike(HOUR_OF_DAY), F.lit(False))
    temp_f = F.coalesce(F.col("h.temp"), F.col("d.temp"), F.lit(DEFAULT_TEMP_F))
    return hours.filter(ok).select(
        "doc_id",
        parse_iso_timestamp(when).alias("weather_time"),
        round_half_up(fahrenheit_to_celsius(temp_f), 2).alias("temp_c"),
        F.coalesce(F.col("h.humidity"), F.col("d.humidity"), F.lit(0.0)).alias("humidity"),
        F.coalesce(F.col("h.precip"), F.col("d.precip"), F.lit(0.0)).alias("precip"),
        F.coalesce(F.col("h.windspeed"), F.col("d.windspeed"), F.lit(0.0)).alias("windspeed"),
        F.coalesce(F.col("h.conditions"), F.col("d.conditions"), F.lit("Unknown")).alias("conditions"),
    ).filter(F.col("weather_time").isNotNull())


def _c1(c):
    return round_half_up(fahrenheit_to_celsius(c), 1)


def _km1(c):
    return round_half_up(miles_to_km(c), 1)


def weather_daily(docs: DataFrame) -> DataFrame:
    """One row per document day in metric units, with its hours nested."""
    days = docs.select("doc_id", F.explode("days").alias("d"))
    hours = F.transform(
        F.coalesce(F.col("d.hours"), F.array()),
        lambda h: F.struct(
            h["datetime"].alias("time"), _c1(h["temp"]).alias("temp_c"),
            _c1(h["feelslike"]).alias("feelslike_c"), h["humidity"].alias("humidity"),
            h["precip"].alias("precip"), _km1(h["windspeed"]).alias("windspeed_kmh"),
            h["conditions"].alias("conditions")))
    return days.select(
        "doc_id", F.col("d.datetime").alias("date"),
        _c1(F.col("d.tempmax")).alias("tempmax_c"), _c1(F.col("d.tempmin")).alias("tempmin_c"),
        _c1(F.col("d.temp")).alias("temp_c"), F.col("d.humidity").alias("humidity"),
        F.col("d.precip").alias("precip"), _km1(F.col("d.windspeed")).alias("windspeed_kmh"),
        _km1(F.col("d.windgust")).alias("windgust_kmh"),
        _km1(F.col("d.visibility")).alias("visibility_km"),
        F.col("d.conditions").alias("conditions"),
        hours.alias("hours"))


def weather_for_day(daily: DataFrame, date: str | None = None) -> DataFrame:
    """The requested day (or the latest one); a day in two documents takes
    the higher doc_id."""
    rows = daily if date is None else daily.filter(F.col("date") == F.lit(date))
    picked = rows.agg(F.max_by(F.struct("doc_id", "date", "temp_c", "conditions", "hours"),
                               F.struct("date", "doc_id")).alias("r"))
    return picked.filter(F.col("r").isNotNull()).select(
        F.col("r.doc_id").alias("doc_id"), F.col("r.date").alias("date"),
        F.col("r.temp_c").alias("temp_c"), F.col("r.conditions").alias("conditions"),
        F.size("r.hours").cast("int").alias("hour_count"))
