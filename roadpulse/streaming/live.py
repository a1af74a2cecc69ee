"""Posted live readings: scoring, the current state per location and the
history rows appended for them. Batch and stream share these transforms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (control_decision, or_text, parse_iso_timestamp, risk_score, round_half_up,
                         speed_status)

# Fields of a live reading, with the default each takes when missing.
LIVE_TEXT = ("location_key", "road_id", "road_name", "district")
LIVE_NUMBERS = ("lat", "lng", "speed_kmph", "weather_temp_c", "humidity_pct", "accident_severity",
                "congestion_km")


def score_live_events(live: DataFrame, as_of: Column) -> DataFrame:
    """Key, id, rounded speed, status, risk, control decision and alerts per reading."""
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in LIVE_TEXT}
    num = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in LIVE_NUMBERS}
    weather = or_text(F.col("weather_condition"), default="Unknown")
    key = F.coalesce(F.when(text["location_key"] != "", text["location_key"]),
                     F.when(text["road_id"] != "", text["road_id"]),
                     F.concat(text["district"], F.lit(":"), text["road_name"]))
    speed = num["speed_kmph"]
    status = speed_status(speed)
    alerts = F.array_compact(F.array(F.when(status == "congested", F.lit("congestion_warning")),
                                     F.when(speed > 60, F.lit("speeding"))))
    return live.select(
        "request_id", key.alias("location_key"),
        F.when(text["road_id"] != "", text["road_id"]).otherwise(key).alias("road_id"),
        F.coalesce(parse_iso_timestamp(F.col("event_time")), as_of).alias("event_time"),
        round_half_up(speed, 2).alias("avg_speed"),
        status.alias("status"),
        risk_score(speed, weather, num["humidity_pct"], num["accident_severity"], num["congestion_km"])
        .alias("risk_score"),
        control_decision(status, num["accident_severity"]).alias("decision"),
        alerts.alias("alerts"),
        text["district"].alias("district"), text["road_name"].alias("road_name"),
        F.coalesce(F.col("vehicle_count"), F.lit(0)).cast("int").alias("vehicle_count"),
        num["accident_severity"].alias("accident_severity"), weather.alias("weather_condition"),
        num["lat"].alias("lat"), num["lng"].alias("lng"),
        *[F.col(c) for c in ("batch_id", "received_at") if c in live.columns])


SCORED_COLUMNS = ("request_id", "location_key", "road_id", "event_time", "avg_speed", "status",
                  "risk_score", "decision", "alerts")
STATE_COLUMNS = ("location_key", "road_id", "request_id", "event_time", "avg_speed", "status",
                 "risk_score", "decision")


def latest_per_key(scored: DataFrame) -> DataFrame:
    """The newest scored reading per non-empty key, by (event_time, request_id)."""
    rows = scored.filter(F.col("location_key") != "")
    cols = [c for c in STATE_COLUMNS if c != "location_key"]
    g = rows.groupBy("location_key").agg(
        F.max_by(F.struct(*cols), F.struct("event_time", "request_id")).alias("_r"))
    return g.select("location_key", *[F.col("_r")[c].alias(c) for c in cols])


def live_road_state(scored: DataFrame, as_of: Column, ttl_seconds: float = 120.0) -> DataFrame:
    """Current state per key, dropped once its newest reading is older than the TTL."""
    state = latest_per_key(scored)
    return state.filter(F.col("event_time") >= as_of - F.make_interval(secs=F.lit(float(ttl_seconds)))) \
        .select("location_key", "road_id", "request_id", "event_time", "avg_speed", "status", "risk_score")


def event_history_rows(scored: DataFrame, written_at: Column) -> DataFrame:
    """History rows for scored readings with a non-empty key; the id is
    the request id, so a retried batch writes the same ids again."""
    rows = scored.filter(F.col("location_key") != "")
    payload = F.to_json(F.struct(*[F.col(c) for c in scored.columns
                                   if c not in ("batch_id", "received_at")]))
    return rows.select(
        F.col("request_id").alias("id"),
        "location_key", "road_id", "district", "road_name", "event_time",
        F.col("avg_speed").alias("speed_kmph"), "vehicle_count", "status", "risk_score",
        "accident_severity", "weather_condition", payload.alias("payload"), written_at.alias("created_at"))


# State kept per location key by the evicting live-state stream.
STATE_SCHEMA = ("road_id string, request_id long, event_time timestamp, avg_speed double, "
                "status string, risk_score double")
STATE_OUTPUT_SCHEMA = ("location_key string, road_id string, request_id long, event_time timestamp, "
                       "avg_speed double, status string, risk_score double, expired boolean")


def _live_state_update(ttl_ms: int):
    import pandas as pd

    def update(key, batches, state):
        (location_key,) = key
        if state.hasTimedOut:
            old = state.get
            state.remove()
            yield pd.DataFrame([{"location_key": location_key, "road_id": old[0], "request_id": old[1],
                                 "event_time": old[2], "avg_speed": old[3], "status": old[4],
                                 "risk_score": old[5], "expired": True}])
            return
        best = state.get if state.exists else None
        for pdf in batches:
            top = pdf.sort_values(["event_time", "request_id"]).iloc[-1]
            cand = (top["road_id"], int(top["request_id"]), top["event_time"], float(top["avg_speed"]),
                    top["status"], float(top["risk_score"]))
            if best is None or (pd.Timestamp(cand[2]), cand[1]) > (pd.Timestamp(best[2]), best[1]):
                best = cand
        state.update(best)
        state.setTimeoutTimestamp(int(pd.Timestamp(best[2]).timestamp() * 1000) + 1)
        yield pd.DataFrame([{"location_key": location_key, "road_id": best[0], "request_id": best[1],
                             "event_time": best[2], "avg_speed": best[3], "status": best[4],
                             "risk_score": best[5], "expired": False}])
    return update


def evicting_live_state(scored_stream: DataFrame, ttl_seconds: float = 120.0) -> DataFrame:
    """Latest reading per key kept in streaming state; a key whose newest
    reading falls behind the watermark by more than the TTL is removed from
    state and emitted once with `expired` set.

    The watermark trails by the TTL, so a reading that is late but still within
    it counts, even if another key is ahead."""
    import sys
    from pyspark import cloudpickle
    from pyspark.sql.streaming.state import GroupStateTimeout
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = scored_stream.filter(F.col("location_key") != "").select(
        "location_key", "road_id", "request_id", "event_time", "avg_speed", "status", "risk_score")
    return (rows.withWatermark("event_time", f"{ttl_seconds} seconds").groupBy("location_key")
            .applyInPandasWithState(_live_state_update(int(ttl_seconds * 1000)), STATE_OUTPUT_SCHEMA,
                                    STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout))
