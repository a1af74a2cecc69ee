"""Candidate via-roads of route requests."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadpulse.operators.routes import route_candidates

ROADS = [  # made-up roads: id, district, latitude
    ("a", "north", 10.80), ("b", "north", 10.81), ("c", "south", 10.70), ("d", "south", 10.71),
    ("e", "west", 10.75), ("f", "far", 12.0), ("g", None, 14.0), ("h", "alone", 16.0), ("i", "pair", 20.0), ("j", "pair", 20.0)]
REQUESTS = {1: ("a", "c"), 2: ("a", "b"), 3: ("g", "h"), 4: ("f", "f"), 5: ("i", "j")}


def test_each_pair_is_found_once_and_not_shuffled(spark):
    roads = spark.createDataFrame(
        [(i, i, f"road {i}", d, lat, 106.7, 30.0, 2.0, 10.0) for i, d, lat in ROADS],
        "road_id string, location_key string, road_name string, district string, lat double, lng double, "
        "avg_speed double, estimated_delay double, risk_score double")
    trips = spark.createDataFrame([(k, *ends) for k, ends in REQUESTS.items()],
                                  "request_id bigint, from_road string, to_road string")
    found = route_candidates(trips, roads)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "request_id" in line and "c_road_id" in line]
    everything = {i for i, *_ in ROADS}
    expected = {1: {"b", "d", "e"}, 2: {"e"}, 3: everything - {"g", "h"}, 5: everything - {"i", "j"}}
    assert sorted((r.request_id, r.road_id) for r in found.collect()) == sorted(
        (k, road) for k, roads in expected.items() for road in roads)


def _first(candidates, order, n):
    place = F.row_number().over(Window.partitionBy("request_id").orderBy(order, "road_id"))
    return sorted(tuple(r) for r in candidates.select("request_id", "road_id", place.alias("n")).filter(F.col("n") <= n).collect())


def test_best_candidates_are_found_without_pairing_all_roads(spark):
    """Made-up roads, packed so that many lie just inside or outside the radius."""
    rng = random.Random(5)
    roads = spark.createDataFrame(
        [(f"r{i:04}", f"r{i:04}", "", rng.choice(["north", "south", None, f"own {i}", f"own {i}"]), rng.uniform(10.7, 10.9),
          rng.uniform(106.6, 106.8), float(rng.randint(5, 60)), float(rng.randint(0, 9)), float(rng.randint(0, 90)))
         for i in range(1500)] + [("far", "far", "", "far", 50.0, 10.0, 30.0, 1.0, 1.0), ("off", "off", "", "off", -50.0, 10.0, 30.0, 1.0, 1.0)],
        "road_id string, location_key string, road_name string, district string, lat double, lng double, "
        "avg_speed double, estimated_delay double, risk_score double")
    ends = [(i, f"r{rng.randrange(1500):04}", f"r{rng.randrange(1500):04}") for i in range(60)] + [(60, "far", "off")]
    trips = spark.createDataFrame(ends, "request_id bigint, from_road string, to_road string")
    every, best = route_candidates(trips, roads).cache(), route_candidates(trips, roads, best_only=True).cache()
    assert best.count() < every.count() / 10
    assert best.select("request_id", "road_id").distinct().count() == best.count()
    for order, n in ((F.desc("fast_score"), 1), (F.desc("safe_score"), 1), (F.desc("risk_score"), 4)):
        assert _first(best, order, n) == _first(every, order, n)
