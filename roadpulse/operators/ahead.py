"""A congestion model that looks 30 minutes ahead.

It never sees the reading it predicts. What it knows of a row is where and when it
is, and what was observed at least LEAD_SECONDS before: how often the location was
congested on earlier days, at all hours and at this one, its last speed, the last
accident, and the weather.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .backtest import next_within
from .model import CongestionModel

LEAD_SECONDS = 1800
RECENT_SECONDS = 3 * 3600  # how old a last speed or accident may be
LOCAL = "+07:00"
PRIOR = 20                 # observations that an unknown location starts with
USUAL = 0.15               # share of them that is congested
FEATURES = ("hour", "weekday", "location_share", "location_hour_share", "hour_share", "last_speed", "last_age",
            "accident_severity", "temp_c", "humidity", "rain")
TREES = {"maxIter": 40, "maxDepth": 4, "stepSize": 0.15, "subsamplingRate": 0.8, "minInstancesPerNode": 20}


def _share(rows: DataFrame, known: DataFrame, name: str, last: date | None, *keys: str) -> DataFrame:
    """`rows` with the share of `known` rows of equal `keys` that were congested before the day `known_day`, up to `last`."""
    daily = known.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("congested").alias("c"))
    order = Window.partitionBy(*keys).orderBy("day")
    # What is known after a day holds until the next day with observations.
    until = F.coalesce(F.lead("day").over(order), F.greatest(F.lit(last), F.date_add("day", 1)))
    share = (F.sum("c").over(order) + PRIOR * USUAL) / (F.sum("n").over(order) + PRIOR)
    history = daily.select(*keys, F.date_add("day", 1).alias("from"), until.alias("until"), share.alias(name)).select(
        *keys, F.explode(F.sequence("from", "until")).alias("known_day"), name)
    return rows.join(history, [*keys, "known_day"], "left").withColumn(name, F.coalesce(name, F.lit(USUAL)))


def _last_before(rows: DataFrame, events: DataFrame, name: str) -> DataFrame:
    """`rows` with the last event of their location, LEAD_SECONDS old at least, as the struct `name`.

    The search for the next event does that with time running backwards."""
    asked = rows.select(F.col("location_key").alias("key"), (-F.unix_micros("event_time") + LEAD_SECONDS * 1_000_000).alias("at"), "obs_id")
    found = next_within(asked, events.withColumn("at", -F.col("at")), RECENT_SECONDS)
    return rows.join(found.select("obs_id", F.col("event").alias(name)), "obs_id", "left")


def ahead_features(clean: DataFrame, hourly: DataFrame, accidents: DataFrame) -> DataFrame:
    """obs_id, event_time, congested and FEATURES of every clean row (obs_id, event_time, location_key, speed_kmph)."""
    local = F.from_utc_timestamp("event_time", LOCAL)
    known_at = F.col("event_time") - F.make_interval(secs=F.lit(float(LEAD_SECONDS)))
    rows = clean.select(
        "obs_id", "event_time", "location_key", (F.col("speed_kmph") < 20).cast("int").alias("congested"),
        F.hour(local).alias("hour"), F.dayofweek(local).alias("weekday"), F.to_date("event_time").alias("day"),
        F.to_date(known_at).alias("known_day"), F.date_trunc("hour", known_at).alias("weather_time"))
    rows = materialize(rows, "ahead-rows")
    known = rows.select("location_key", "hour", "day", "congested")
    last = known.agg(F.max("day")).first()[0]
    rows = _share(rows, known, "location_share", last, "location_key")
    rows = _share(rows, known, "location_hour_share", last, "location_key", "hour")
    rows = _share(rows, known, "hour_share", last, "hour")
    named = ~F.col("location_key").endswith(":")
    event = [F.col("location_key").alias("key"), F.unix_micros("event_time").alias("at")]
    rows = _last_before(rows, clean.where(named).select(*event, F.col("obs_id").alias("id"), "speed_kmph"), "last")
    crashes = accidents.where(named).withColumnRenamed("accident_time", "event_time")
    rows = _last_before(rows, crashes.select(*event, F.col("report_id").alias("id"), "severity"), "accident")
    weather = hourly.groupBy("weather_time").agg(F.max_by(F.struct("temp_c", "humidity", "conditions"), "doc_id").alias("w"))
    number = lambda value, default: F.coalesce(value.cast("double"), F.lit(float(default)))
    made: dict[str, Column] = {
        "last_speed": number(F.col("last.speed_kmph"), -1),
        "last_age": number((F.unix_micros("event_time") + F.col("last.at")) / 60_000_000, -1),
        "accident_severity": number(F.col("accident.severity"), 0), "temp_c": number(F.col("w.temp_c"), 30),
        "humidity": number(F.col("w.humidity"), 70),
        "rain": number(F.lower("w.conditions").rlike("rain|storm|thunder").cast("int"), 0)}
    return rows.join(weather, "weather_time", "left").select(
        "obs_id", "event_time", "congested", "day", *[made.get(name, F.col(name)).alias(name) for name in FEATURES])


def split_by_date(rows: DataFrame) -> DataFrame:
    """`rows` with `held_out`: true on the last fifth of all dates (`day`), rounded up."""
    days = rows.select("day").distinct()
    place = F.row_number().over(Window.orderBy(F.desc("day")))  # over one row for each date
    held = days.select("day", (place <= F.ceil(F.count(F.lit(1)).over(Window.partitionBy()) / 5)).alias("held_out"))
    return rows.join(F.broadcast(held), "day")


def train_ahead_model(train: DataFrame) -> CongestionModel:
    """Boosted trees over FEATURES; a constant if the rows hold one class."""
    classes = [r[0] for r in train.select("congested").distinct().collect()]
    if not classes:
        raise ValueError("no training rows")
    if len(classes) == 1:
        return CongestionModel(FEATURES, "constant", constant=float(classes[0]))
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features_vec"),
              GBTClassifier(labelCol="congested", featuresCol="features_vec", seed=42, **TREES)]
    return CongestionModel(FEATURES, "gbt_ahead", Pipeline(stages=stages).fit(train))
