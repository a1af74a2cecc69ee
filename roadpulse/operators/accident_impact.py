"""Accidents next to the traffic and the weather around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

PIECES = 12  # parts of the span that have their own sums


def speed_around_accidents(accidents: DataFrame, observations: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Mean speed at each accident's location in the span before and after it.

    Observations are added up for each location and twelfth of the span. An accident
    takes the sums of the pieces that lie whole before or after it, and single
    observations only from the three pieces that its limits cut. So a busy
    location costs a few rows for each accident, whatever its traffic. A location
    key that ends in ':' names no road and matches nothing.
    """
    width, span = span_seconds * 1_000_000 // PIECES, span_seconds * 1_000_000
    named = ~F.coalesce(F.col("location_key").endswith(":"), F.lit(True))
    seen = materialize(observations.where(named).select(
        "location_key", F.unix_micros("event_time").alias("at"), "speed_kmph",
        F.floor(F.unix_micros("event_time") / width).alias("piece")), "speeds")
    sums = seen.groupBy("location_key", "piece").agg(F.count(F.lit(1)).alias("n"), F.sum("speed_kmph").alias("total"))

    t = F.col("t")
    first, middle, last = (F.floor(x / width) for x in (t - span, t, t + span))
    known = accidents.where(named).select("report_id", "location_key", F.unix_micros("accident_time").alias("t"))
    def between(a, b, after):  # the pieces strictly between two
        return F.transform(F.filter(F.sequence(a, b), lambda piece: (piece > a) & (piece < b)),
                           lambda piece: F.struct(piece.alias("piece"), F.lit(after).alias("after")))
    whole = known.select("report_id", "location_key", F.inline(F.concat(between(first, middle, False), between(middle, last, True))))
    cut = known.select("report_id", "location_key", "t", F.explode(F.array_distinct(F.array(first, middle, last))).alias("piece"))
    near = (F.col("at") >= t - span) & (F.col("at") < t + span)
    parts = whole.join(sums, ["location_key", "piece"]).select("report_id", "after", "n", "total").unionByName(
        cut.join(seen, ["location_key", "piece"]).where(near).select(
            "report_id", (F.col("at") >= t).alias("after"), F.lit(1).cast("bigint").alias("n"), F.col("speed_kmph").alias("total")))
    after = F.col("after")
    found = parts.groupBy("report_id").agg(
        F.sum(F.when(~after, F.col("n"))).alias("n0"), F.sum(F.when(after, F.col("n"))).alias("n1"),
        F.sum(F.when(~after, F.col("total"))).alias("s0"), F.sum(F.when(after, F.col("total"))).alias("s1"))
    before_speed, after_speed = F.col("s0") / F.col("n0"), F.col("s1") / F.col("n1")
    return accidents.join(found, "report_id", "left").select(
        "report_id", "accident_time", "location_key", "severity",
        F.coalesce("n0", F.lit(0)).alias("observations_before"), F.coalesce("n1", F.lit(0)).alias("observations_after"),
        before_speed.alias("speed_before"), after_speed.alias("speed_after"), (after_speed - before_speed).alias("speed_change"))


def weather_at_accidents(accidents: DataFrame, hourly: DataFrame) -> DataFrame:
    """Each accident with the weather hour nearest in time, however far.

    The earlier hour wins at equal distance, and the higher document id at equal time.
    An accident is compared with the hours of its UTC day, the last one before that
    day and the first one after it. Without any weather hour the columns are null.
    """
    day = lambda time: F.to_date(time).alias("day")
    hours = hourly.where("weather_time IS NOT NULL").groupBy("weather_time").agg(
        F.max_by(F.struct("temp_c", "humidity", "conditions"), "doc_id").alias("w"))
    hour = F.struct("weather_time", "w")
    by_day = hours.groupBy(day("weather_time")).agg(
        F.collect_list(hour).alias("hours"), F.min_by(hour, "weather_time").alias("first"), F.max_by(hour, "weather_time").alias("last"))
    days = by_day.join(accidents.select(day("accident_time")).distinct(), "day", "full_outer")
    in_order = Window.orderBy("day")  # over one row for each day
    near = days.select("day", F.concat(
        F.coalesce("hours", F.array()), F.array_compact(F.array(
            F.last("last", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
            F.first("first", ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing))))).alias("hours"))
    at = F.unix_micros("accident_time")
    nearest = F.array_min(F.transform("hours", lambda h: F.struct(
        F.abs(F.unix_micros(h["weather_time"]) - at).alias("distance"), h["weather_time"].alias("weather_time"), h["w"].alias("w"))))
    return accidents.withColumn("day", day("accident_time")).join(near, "day", "left").withColumn("hour", nearest).select(
        "report_id", "accident_time", "severity", "hour.weather_time", (F.col("hour.distance") / 60_000_000).alias("minutes_apart"),
        "hour.w.temp_c", "hour.w.humidity", "hour.w.conditions")
