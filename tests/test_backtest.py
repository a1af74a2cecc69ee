"""Forecasts against later observations, on hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.accident_impact import speed_around_accidents
from roadpulse.operators.backtest import backtest, next_within

T0 = dt.datetime(2024, 3, 1)
at = lambda minutes: T0 + dt.timedelta(minutes=minutes)


def test_next_event_equals_a_search(spark):
    import random
    rng = random.Random(2)
    events = [(rng.choice("ab"), rng.randrange(0, 200) * 30_000_000, i) for i in range(150)]
    questions = [(rng.choice("abc"), rng.randrange(-20, 220) * 30_000_000, i) for i in range(200)]
    found = next_within(spark.createDataFrame(questions, "key string, at bigint, name int"),
                        spark.createDataFrame(events, "key string, at bigint, id bigint"), 300).collect()
    for row in found:
        later = [(t, i) for key, t, i in events if key == row.key and row.at <= t <= row.at + 300_000_000]
        assert (row.event and row.event.id) == (min(later)[1] if later else None)
    assert len(found) == 200


def test_backtest_by_hand(spark):
    # A slow road that recovers after half an hour, and a fast one seen once.
    rows = [(1, "r", at(0), 10.0, "congested"), (2, "r", at(20), 12.0, "congested"), (3, "r", at(40), 60.0, "normal"),
            (4, "s", at(0), 90.0, "normal")]
    obs = spark.createDataFrame(rows, "obs_id bigint, road_id string, event_time timestamp, avg_speed double, status string").select(
        "*", F.lit(0.0).alias("risk_score"), F.lit("Sunny").alias("weather_condition"), F.lit(0.0).alias("estimated_delay"))
    got = {r.horizon: r for r in backtest(obs).collect()}
    # 10 minutes: row 1 sees row 2, row 2 sees nothing at 30..40 but row 3 at its very end
    assert [(got[h].forecasts, got[h].checked, got[h].predicted, got[h].actual, got[h].hits) for h in (10, 30, 60)] == [
        (4, 2, 2, 1, 1), (4, 1, 1, 0, 0), (4, 0, 0, 0, 0)]
    assert got[10].accuracy == got[10].precision == 0.5 and got[10].recall == 1
    assert got[30].recall is None and got[30].accuracy == 0 and 0 < got[30].brier <= 1
    assert got[60].brier is None and got[60].accuracy is None


def test_backtest_without_rows(spark):
    empty = spark.createDataFrame([], "obs_id bigint, road_id string, event_time timestamp, avg_speed double, status string, "
                                      "risk_score double, weather_condition string, estimated_delay double")
    assert sorted((r.horizon, r.forecasts, r.brier) for r in backtest(empty).collect()) == [(10, 0, None), (30, 0, None), (60, 0, None)]


def test_speed_around_a_busy_accident(spark):
    import random
    rng = random.Random(4)
    seen = [("d:busy", at(rng.randrange(0, 60_000) / 100), float(rng.randrange(90))) for _ in range(3000)]
    seen += [("d:busy", at(240), 7.0), ("d:busy", at(180), 8.0), ("d:busy", at(300), 9.0), ("d:", at(240), 1.0)]
    accidents = [(1, at(240), "d:busy", 3), (2, at(241.37), "d:busy", 3), (3, at(240), "d:", 1), (4, at(5000), "d:busy", 1), (5, at(0), None, 1)]
    got = {r.report_id: r for r in speed_around_accidents(
        spark.createDataFrame(accidents, "report_id bigint, accident_time timestamp, location_key string, severity int"),
        spark.createDataFrame(seen, "location_key string, event_time timestamp, speed_kmph double")).collect()}
    for report, time, key, _ in accidents[:2]:
        before = [v for k, t, v in seen if k == key and time - dt.timedelta(hours=1) <= t < time]
        after = [v for k, t, v in seen if k == key and time <= t < time + dt.timedelta(hours=1)]
        row = got[report]
        assert (row.observations_before, row.observations_after) == (len(before), len(after))
        assert row.speed_change == pytest.approx(sum(after) / len(after) - sum(before) / len(before))
    assert all(got[i].observations_before == 0 and got[i].speed_change is None for i in (3, 4, 5))
