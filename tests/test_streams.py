"""Stream jobs: a restart from the checkpoint neither loses nor repeats input,
and the stream's final result equals the batch result."""

import datetime as dt
import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from compare import _norm
from roadpulse.operators.observations import normalize_observations
from roadpulse.streaming import live as lv

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _msg(partition, offset, payload, minutes):
    return (partition, offset, None, payload, T0 + dt.timedelta(minutes=minutes))


def _event(road, speed, count, minutes):
    ts = (T0 + dt.timedelta(minutes=minutes)).isoformat()
    return json.dumps({"road_id": road, "speed": speed, "vehicle_count": count, "lat": 10.7, "lng": 106.6,
                       "timestamp": ts})


SCHEMA = "kafka_partition int, kafka_offset bigint, msg_key string, payload string, received_at timestamp"


def _rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def test_ingest_live_matches_batch(spark, tiny):
    from roadpulse.plans import streams
    from roadpulse.plans.common import table
    got = streams.ingest_live(spark, tiny)
    now = F.lit("2024-05-01 00:00:00").cast("timestamp")
    scored = lv.score_live_events(table(spark, tiny, "live_ingest"), now)
    want = lv.latest_per_key(scored)
    total = scored.filter(F.col("location_key") != "").count()
    assert _rows(got.drop("total_events")) == _rows(want.select(*[c for c in got.columns if c != "total_events"]))
    assert {r[0] for r in got.select("total_events").distinct().collect()} == {total}


def test_stream_vehicle_files_equals_fleet_totals(spark, tiny):
    from roadpulse.plans import fleet, streams
    assert _rows(streams.stream_vehicle_files(spark, tiny)) == _rows(fleet.fleet_totals(spark, tiny))


def test_number_of_files_sets_no_number_of_batches(spark, tiny, tmp_path, monkeypatch):
    from roadpulse.plans import fleet, streams
    from roadpulse.plans.common import table
    table(spark, tiny, "vehicle_obs").repartition(12).write.parquet(f"{tmp_path}/vehicle_obs.parquet")
    monkeypatch.setattr(streams, "fresh_work_dir", lambda spark, label: f"{tmp_path}/work")
    assert _rows(streams.stream_vehicle_files(spark, str(tmp_path))) == _rows(fleet.fleet_totals(spark, tiny))
    assert [p.name for p in (tmp_path / "work/out/obs").iterdir() if p.is_dir()] == ["batch_id=0"]


LIVE_SCHEMA = ("request_id long, batch_id long, received_at timestamp, event_time string, location_key string, "
               "road_id string, road_name string, district string, lat double, lng double, speed_kmph double, "
               "vehicle_count int, weather_temp_c double, humidity_pct double, weather_condition string, "
               "accident_severity double, congestion_km double")


def _reading(rid, key, minutes, speed):
    t = T0 + dt.timedelta(minutes=minutes)
    return (rid, 0, t, t.isoformat(), key, "", "", "", 10.7, 106.6, speed, 10, 30.0, 70.0, "Clear", 0.0, 0.0)


READING = ("request_id bigint, batch_id bigint, received_at timestamp, event_time string, location_key string, road_id string, "
           "road_name string, district string, lat double, lng double, speed_kmph double, vehicle_count int, "
           "weather_temp_c double, humidity_pct double, weather_condition string, accident_severity double, congestion_km double")


def _posted(request, batch, key, speed, minute):
    """A made-up posted reading."""
    return (request, batch, T0, f"2024-03-01T00:{minute:02d}:00", key, None, None, None, None, None, speed, 1, *[None] * 5)
