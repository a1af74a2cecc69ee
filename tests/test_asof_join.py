"""The nearest-time join against hand-worked cases and a brute-force search."""

import datetime as dt
import random

from pyspark.sql import functions as F

from roadpulse.operators.asof import nearest_asof_join

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def _at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_ties_and_tolerance(spark):
    # right rows: ids 1, 2 at minute 5 and 3, 4 at minute 15
    right = spark.createDataFrame([(1, _at(5)), (2, _at(5)), (3, _at(15)), (4, _at(15))],
                                  "rid long, rt timestamp")
    left = spark.createDataFrame([(i, _at(m)) for i, m in enumerate([4, 5, 10, 15, 20, 21, 9.999])],
                                 "lid long, lt timestamp")
    out = nearest_asof_join(left, right, "lt", "rt", 300, right_id="rid", right_cols=[])
    got = {r.lid: (r.match.rid if r.match else None) for r in out.collect()}
    # nearest wins; same time -> higher id; equal distance -> earlier; 6 min -> none
    assert got == {0: 2, 1: 2, 2: 2, 3: 4, 4: 4, 5: None, 6: 2}


def test_keyed_matches_brute_force(spark):
    rng = random.Random(7)
    right_rows = [(i, rng.choice("abc"), _at(rng.randint(0, 600) / 2)) for i in range(300)]
    left_rows = [(i, rng.choice("abcd"), _at(rng.randint(0, 1200) / 4)) for i in range(600)]
    left_rows.append((600, "a", None))  # a row without a time matches nothing
    right = spark.createDataFrame(right_rows, "rid long, k string, rt timestamp")
    left = spark.createDataFrame(left_rows, "lid long, k string, lt timestamp")
    out = nearest_asof_join(left, right, "lt", "rt", 120, right_id="rid", right_cols=["k"],
                            keys=[("k", "k")])
    got = {r.lid: (r.match.rid if r.match else None) for r in out.collect()}
    expected = {}
    for lid, k, lt in left_rows:
        best = None
        for rid, rk, rt in right_rows:
            if lt is None or rk != k:
                continue
            d = abs((rt - lt).total_seconds())
            if d <= 120:
                key = (d, 1 if rt > lt else 0, -rid)
                if best is None or key < best[0]:
                    best = (key, rid)
        expected[lid] = best[1] if best else None
    assert got == expected
    assert out.count() == len(left_rows)
