"""Next-road advice: properties that hold for every request."""
from roadpulse.plans.common import roads, table
from roadpulse.operators.routes import next_roads


def test_each_request_gets_the_forecast_of_its_horizon(spark):
    roads = spark.createDataFrame(
        [(f"r{i}", "Q1", 10.0 + i / 1000, 106.0, 30.0, "slow", 20.0, "Clear", 1.0) for i in range(3)],
        "road_id string, district string, lat double, lng double, avg_speed double, status string, risk_score double, "
        "weather_condition string, estimated_delay double")
    forecast = spark.createDataFrame([(f"r{i}", h, h / 100, h / 10) for i in range(3) for h in (10, 60)],
                                     "road_id string, horizon int, probability double, delay double")
    asked = spark.createDataFrame([(1, "r0", 10), (2, "r0", 60)], "request_id long, road_id string, horizon int")
    got = next_roads(asked, roads, forecast).collect()
    assert len(got) == 4
    assert {(r.request_id, r.probability, r.delay) for r in got} == {(1, 0.1, 1.0), (2, 0.6, 6.0)}


def test_requests_from_one_road_share_the_work(spark):
    """Roads are paired with the 2 roads that are asked for, not with the 500 requests."""
    roads = spark.createDataFrame(
        [(f"r{i}", "Q1", 10.0 + i / 1000, 106.0, 30.0, "slow", 20.0, "Clear", 1.0) for i in range(9)],
        "road_id string, district string, lat double, lng double, avg_speed double, status string, risk_score double, "
        "weather_condition string, estimated_delay double")
    asked = spark.range(500).selectExpr("id AS request_id", "concat('r', id % 2) AS road_id", "30 AS horizon")
    found = next_roads(asked, roads)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Window" in line and "request_id" in line]
    got = found.groupBy("from_id", "road_id", "rank", "score").count().collect()
    assert len(got) == 12 and {r["count"] for r in got} == {250}
