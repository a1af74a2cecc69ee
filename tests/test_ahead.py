"""What the model that looks ahead may know of a row."""

from pyspark.sql import functions as F

from roadpulse.operators.ahead import FEATURES, ahead_features, split_by_date, train_ahead_model
from roadpulse.plans.offline import ahead_inputs


def test_own_and_recent_readings_are_not_seen(spark, tiny):
    clean, hourly, accidents = ahead_inputs(spark, tiny)
    before = ahead_features(clean, hourly, accidents).collect()
    latest = max(r.event_time for r in before)
    # other speeds in the last half hour change no row's features
    hidden = F.col("event_time") > F.lit(latest) - F.expr("INTERVAL 30 MINUTES")
    other = clean.withColumn("speed_kmph", F.when(hidden, F.when(F.col("speed_kmph") < 20, 90.0).otherwise(5.0)).otherwise(F.col("speed_kmph")))
    after = {r.obs_id: r for r in ahead_features(other, hourly, accidents).collect()}
    assert len(after) == len(before) == clean.count()
    assert all(all(r[c] == after[r.obs_id][c] for c in FEATURES) for r in before)
    assert sum(r.congested != after[r.obs_id].congested for r in before) > 0


def test_last_speed_is_half_an_hour_old(spark):
    rows = [(1, "2024-03-05 08:00:00", "d:r", 10.0), (2, "2024-03-05 08:20:00", "d:r", 70.0), (3, "2024-03-05 08:50:00", "d:r", 33.0),
            (4, "2024-03-05 08:49:59", "d:r", 33.0), (5, "2024-03-06 12:00:00", "d:r", 5.0), (6, "2024-03-05 08:50:00", "d:", 5.0)]
    clean = spark.createDataFrame(rows, "obs_id bigint, event_time string, location_key string, speed_kmph double") \
        .withColumn("event_time", F.col("event_time").cast("timestamp"))
    hourly = spark.createDataFrame([], "doc_id bigint, weather_time timestamp, temp_c double, humidity double, conditions string")
    accidents = spark.createDataFrame([], "report_id bigint, accident_time timestamp, location_key string, severity int")
    got = {r.obs_id: r for r in ahead_features(clean, hourly, accidents).collect()}
    assert {i: r.last_speed for i, r in got.items()} == {1: -1, 2: -1, 3: 70, 4: 10, 5: -1, 6: -1}
    assert got[3].last_age == 30 and got[3].hour == 15  # local time
    assert got[5].location_share < got[1].location_share + 1 and got[1].location_share == 0.15 != got[5].location_share
    days = split_by_date(ahead_features(clean, hourly, accidents))
    assert {r.obs_id for r in days.where("held_out").collect()} == {5}
    assert train_ahead_model(clean.select(F.lit(1).alias("congested"))).constant == 1
