"""Approximate distinct vehicles stay within 5% of the exact count, and are
exact for small groups."""

from compare import _norm, duckdb_rows
from roadpulse.plans import telemetry
from roadpulse.plans.sql import reference_sql



def _exact(root):
    body = reference_sql("medallion_silver").split("\nSELECT * FROM silver")[0]
    sql = body + "\nSELECT district, event_date, count(DISTINCT vehicle_id) AS vehicles, count(*) AS observations\n" \
        "FROM silver WHERE coalesce(vehicle_id, '') <> '' AND event_ts IS NOT NULL GROUP BY district, event_date"
    _, rows = duckdb_rows(root, sql)
    return {(r[0], _norm(r[1])): (r[2], r[3]) for r in rows}


def test_distinct_vehicles_within_bounds(spark, sf001, odd):
    for root in (sf001, odd):
        exact = _exact(root)
        got = {(r.district, _norm(r.event_date)): (r.vehicles, r.observations)
               for r in telemetry.distinct_vehicles_approx(spark, root).collect()}
        assert set(got) == set(exact)
        for k, (n, obs) in exact.items():
            est, o = got[k]
            assert o == obs
            if n < 100:
                assert est == n, k
            else:
                assert abs(est - n) <= 0.05 * n, k
