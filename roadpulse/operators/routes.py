"""Route answers for a whole table of requests in one job.

A request names two roads in free text. Ends are resolved with an equi-join on
road aliases; candidate via-roads come from a latitude-band equi-join (exact
after the great-circle filter) and a district equi-join, so no request is
compared with every road unless it has no candidate at all, which is the
documented fallback. Via choices and roads to avoid are per-request arg-max
and top-k aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import clamp, haversine_km, round_half_up
from ..session import materialize

# Radius around the trip midpoint that holds candidate via-roads (km).
CANDIDATE_RADIUS_KM = 8.0
# Width of a latitude band in degrees: one degree of latitude is at least 110.5 km.
KM_PER_LAT_DEGREE = 110.5
# Candidates near a request are looked up from the next point of a grid this share of the radius wide.
GRID_SHARE = 1 / 8
# How many roads a request needs of each order (a via, or four risky ones), and two more, which may be its ends.
SHORT_LISTS = ((lambda: -F.col("c_fast_score"), 3), (lambda: -F.col("c_safe_score"), 3), (lambda: F.desc("c_risk_score"), 6))
# Route kinds in their tie-break order.
ROUTE_TYPES = ("direct", "fast", "safe")


def _norm(c: Column) -> Column:
    return F.lower(F.trim(c))


def road_aliases(roads: DataFrame) -> DataFrame:
    """(alias, priority, road_id): id-or-key first, road name second."""
    key = F.when(F.coalesce(F.col("road_id"), F.lit("")) != "", F.col("road_id")).otherwise(F.col("location_key"))
    by_key = roads.select(_norm(key).alias("alias"), F.lit(1).alias("priority"), "road_id")
    by_name = roads.select(_norm(F.col("road_name")).alias("alias"), F.lit(2).alias("priority"), "road_id")
    return by_key.unionByName(by_name).filter(F.coalesce(F.col("alias"), F.lit("")) != "")


def find_roads(trips: DataFrame, roads: DataFrame) -> DataFrame:
    """One row per request and end with the road it names (null if none)."""
    ends = trips.select("request_id", F.inline(F.array(
        F.struct(F.lit("from").alias("end"), F.col("from_road").alias("query")),
        F.struct(F.lit("to").alias("end"), F.col("to_road").alias("query")))))
    ends = ends.withColumn("_q", _norm(F.col("query")))
    aliases = road_aliases(roads)
    matched = (ends.filter(F.coalesce(F.col("_q"), F.lit("")) != "")
               .join(aliases, F.col("_q") == F.col("alias"))
               .groupBy("request_id", "end")
               .agg(F.min_by("road_id", F.struct("priority", "road_id")).alias("road_id")))
    return ends.join(matched, ["request_id", "end"], "left").select("request_id", "end", "query", "road_id")


def resolved_trips(trips: DataFrame, roads: DataFrame) -> DataFrame:
    """Requests with both ends resolved: from_* and to_* road attributes."""
    found = find_roads(trips, roads)
    attrs = roads.select("road_id", "road_name", "district", "lat", "lng", "avg_speed",
                         "estimated_delay", "risk_score")
    f = found.filter("end = 'from'").select("request_id", F.col("road_id").alias("from_id"))
    t = found.filter("end = 'to'").select("request_id", F.col("road_id").alias("to_id"))
    both = f.join(t, "request_id").filter(F.col("from_id").isNotNull() & F.col("to_id").isNotNull())
    fa = attrs.select(*[F.col(c).alias(f"from_{c}" if c != "road_id" else "from_id") for c in attrs.columns])
    ta = attrs.select(*[F.col(c).alias(f"to_{c}" if c != "road_id" else "to_id") for c in attrs.columns])
    return both.join(fa, "from_id").join(ta, "to_id")


def rejected_requests(trips: DataFrame, roads: DataFrame) -> DataFrame:
    """Requests the route builder cannot answer, with the reason."""
    found = find_roads(trips, roads).groupBy("request_id").agg(
        F.max(F.when(F.col("end") == "from", F.col("road_id"))).alias("from_id"),
        F.max(F.when(F.col("end") == "to", F.col("road_id"))).alias("to_id"))
    reason = (F.when(F.col("from_id").isNull(), "unknown_from").when(F.col("to_id").isNull(), "unknown_to")
              .when(F.col("from_id") == F.col("to_id"), "equal_ends"))
    return found.select("request_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _band(lat: Column, radius_km: float) -> Column:
    """Latitude band as high as the radius: what is within it lies in the same or the next."""
    return F.floor(lat / F.lit(radius_km / KM_PER_LAT_DEGREE))


def resolved_once(trips: DataFrame, roads: DataFrame) -> DataFrame:
    """Resolved requests written once to the checkpoint folder: every route
    view reads them several times."""
    return materialize(resolved_trips(trips, roads), "route-requests")


def _best(roads: DataFrame, *place: str, sure: Column | None = None) -> DataFrame:
    """The roads of each place that can be among the first of SHORT_LISTS for a request there.

    Only roads that are `sure` to be candidates (default: all) push others out."""
    sure = F.lit(True) if sure is None else sure
    kept = F.lit(False)
    for order, n in SHORT_LISTS:
        before = Window.partitionBy(*place).orderBy(order(), "c_road_id").rowsBetween(Window.unboundedPreceding, -1)
        kept = kept | (F.coalesce(F.count_if(sure).over(before), F.lit(0)) < n)
    return roads.withColumn("_kept", kept).filter("_kept").drop("_kept")


def _best_nearby(requests: DataFrame, roads: DataFrame, radius_km: float) -> DataFrame:
    """The best roads around each grid point (`_y`, `_x`) that is next to a request's midpoint.

    A midpoint is at most `off` km from its grid point, so roads closer than the radius less `off` are
    near all of its requests, and roads farther than the radius and `off` near none."""
    step, off = radius_km * GRID_SHARE / KM_PER_LAT_DEGREE, radius_km * GRID_SHARE * 1.02
    band = _band(F.col("c_lat"), radius_km + off)
    banded = roads.select("*", F.explode(F.array(band - 1, band, band + 1)).alias("_band"))
    points = requests.select(*_grid_point(radius_km)).distinct().withColumn("_band", _band(F.col("_y") * step, radius_km + off))
    around = points.join(banded, "_band").drop("_band").withColumn(
        "_km", haversine_km(F.col("_y") * step, F.col("_x") * step, "c_lat", "c_lng")).filter(F.col("_km") <= radius_km + off)
    return materialize(_best(around, "_y", "_x", sure=F.col("_km") <= radius_km - off).drop("_km"), "nearby-roads")


def _grid_point(radius_km: float) -> list[Column]:
    step = radius_km * GRID_SHARE / KM_PER_LAT_DEGREE
    return [F.floor(F.col(f"mid_{c}") / step + 0.5).alias(name) for c, name in (("lat", "_y"), ("lng", "_x"))]


def route_candidates(trips: DataFrame, roads: DataFrame, radius_km: float = CANDIDATE_RADIUS_KM,
                     resolved: DataFrame | None = None, best_only: bool = False) -> DataFrame:
    """Candidate via-roads per request with different ends, with their scores.

    With `best_only`, those that can't be a request's best by either score, or among its four
    riskiest, are left out before requests and roads are paired: each request then has some dozens."""
    rt = resolved if resolved is not None else resolved_once(trips, roads)
    rt = rt.filter(F.col("from_id") != F.col("to_id"))
    rt = rt.select("request_id", "from_id", "to_id", "from_district", "to_district",
                   ((F.col("from_lat") + F.col("to_lat")) / 2).alias("mid_lat"),
                   ((F.col("from_lng") + F.col("to_lng")) / 2).alias("mid_lng"))
    cand_cols = ["road_id", "district", "lat", "lng", "avg_speed", "estimated_delay", "risk_score"]
    # candidate columns carry a prefix so that joining the snapshot to requests built from it is unambiguous
    cand_cols += ["fast_score", "safe_score"]
    r = roads.select(
        "*", (1.3 * F.col("avg_speed") - 1.1 * F.col("estimated_delay") - 0.7 * F.col("risk_score")).alias("fast_score"),
        (0.8 * F.col("avg_speed") - 0.9 * F.col("estimated_delay") - 1.6 * F.col("risk_score")).alias("safe_score"))
    r = r.select(*[F.col(c).alias(f"c_{c}") for c in cand_cols])
    c_cols = [f"c_{c}" for c in cand_cols]
    others = (F.col("c_road_id") != F.col("from_id")) & (F.col("c_road_id") != F.col("to_id"))
    at_from = F.col("from_district") == F.col("c_district")
    at_to = F.col("to_district") == F.col("c_district")
    band = _band(F.col("c_lat"), radius_km)
    if best_only:
        place, around = _grid_point(radius_km), _best_nearby(rt, r, radius_km)
        in_district = _best(r, "c_district")
        anywhere = _best(in_district)
    else:
        place = [_band(F.col("mid_lat"), radius_km).alias("_band")]
        around = r.select("*", F.explode(F.array(band - 1, band, band + 1)).alias("_band"))
        in_district = anywhere = r
    keys = ["_y", "_x"] if best_only else ["_band"]

    def nearby(requests: DataFrame) -> DataFrame:
        return (requests.select("*", *place).join(around, keys)
                .filter(others & (haversine_km("mid_lat", "mid_lng", "c_lat", "c_lng") <= radius_km)))

    # Each candidate comes from one of three joins only, so pairs need no shuffle to find repeats.
    by_from = rt.join(in_district, at_from & others)
    by_to = rt.join(in_district, at_to & others & ~F.coalesce(at_from, F.lit(False)))
    near = nearby(rt).filter(~F.coalesce(at_from, F.lit(False)) & ~F.coalesce(at_to, F.lit(False)))
    # Requests with no candidate take every other road (a theta join on those requests only).
    # The number of roads in a district tells whether it holds others than the two ends.
    sizes = r.groupBy("c_district").agg(F.count("c_road_id").alias("_n"))
    ends_there = F.lit(1) + F.coalesce(F.col("from_district") == F.col("to_district"), F.lit(False)).cast("int")
    alone = rt
    for end in ("from", "to"):
        size = sizes.select(F.col("c_district").alias(f"{end}_district"), F.col("_n").alias(f"_{end}_n"))
        alone = alone.join(size, f"{end}_district", "left").filter(F.coalesce(f"_{end}_n", F.lit(0)) <= ends_there)
    lonely = alone.join(nearby(alone).select("request_id").distinct(), "request_id", "left_anti")
    rest = lonely.join(anywhere, others)
    allc = by_from.select("request_id", *c_cols)
    for part in (by_to, near, rest):
        allc = allc.unionByName(part.select("request_id", *c_cols))
    allc = allc.select("request_id", *[F.col(f"c_{c}").alias(c) for c in cand_cols])
    return allc.select(
        "request_id", "road_id", "risk_score", "fast_score", "safe_score", "avg_speed", "estimated_delay", "lat", "lng")


def _route_metrics(points: list, direct_km: Column, n_vias: int) -> dict:
    """Distance, speed, delay, risk, travel and total of a route through `points`
    (each a dict of lat, lng, speed, delay, risk columns)."""
    km = F.lit(0.0)
    for a, b in zip(points, points[1:]):
        km = km + haversine_km(a["lat"], a["lng"], b["lat"], b["lng"])
    km = F.when(km <= 0, direct_km * (1 + 0.12 * n_vias)).otherwise(km)
    speeds = [F.coalesce(p["speed"], F.lit(20.0)) for p in points]
    speed = F.greatest(F.lit(8.0), sum(speeds[1:], speeds[0]) / len(points))
    delays = [F.coalesce(p["delay"], F.lit(0.0)) for p in points]
    delay = F.greatest(F.lit(0.0), 0.75 * sum(delays[1:], delays[0]))
    risks = [F.coalesce(p["risk"], F.lit(0.0)) for p in points]
    risk = sum(risks[1:], risks[0]) / len(points)
    travel = F.greatest(F.lit(1.0), km / speed * 60)
    return {"km": km, "speed": speed, "delay": delay, "risk": risk, "travel": travel, "total": travel + delay}


def _point(prefix: str) -> dict:
    return {"lat": F.col(f"{prefix}_lat"), "lng": F.col(f"{prefix}_lng"), "speed": F.col(f"{prefix}_avg_speed"),
            "delay": F.col(f"{prefix}_estimated_delay"), "risk": F.col(f"{prefix}_risk_score")}


def route_options(trips: DataFrame, roads: DataFrame, allow_equal_ends: bool = False) -> DataFrame:
    """Direct, fast and safe routes per request, scored and ranked in the request."""
    resolved = resolved_once(trips, roads)
    rt = resolved
    if not allow_equal_ends:
        rt = rt.filter(F.col("from_id") != F.col("to_id"))
    cands = route_candidates(trips, roads, resolved=resolved, best_only=True)
    picks = cands.groupBy("request_id").agg(
        F.min_by(F.struct("road_id", "lat", "lng", "avg_speed", "estimated_delay", "risk_score"),
                 F.struct(-F.col("fast_score"), F.col("road_id"))).alias("fast"),
        F.min_by(F.struct("road_id", "lat", "lng", "avg_speed", "estimated_delay", "risk_score"),
                 F.struct(-F.col("safe_score"), F.col("road_id"))).alias("safe"))
    w = Window.partitionBy("request_id").orderBy(F.desc("risk_score"), F.asc("road_id"))
    risky = (cands.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 4)
             .groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("_r", "road_id"))).alias("_risky")))
    base = rt.join(picks, "request_id", "left").join(risky, "request_id", "left")
    direct_km = F.greatest(F.lit(0.2), haversine_km("from_lat", "from_lng", "to_lat", "to_lng"))
    base = base.withColumn("direct_km", direct_km)
    f, t = _point("from"), _point("to")

    def via(name: str) -> dict:
        v = F.col(name)
        return {"lat": v["lat"], "lng": v["lng"], "speed": v["avg_speed"], "delay": v["estimated_delay"],
                "risk": v["risk_score"]}

    def route(kind: str, points: list, n_vias: int, via_id: Column) -> Column:
        m = _route_metrics(points, F.col("direct_km"), n_vias)
        avoid = F.transform(
            F.slice(F.filter(F.coalesce(F.col("_risky"), F.array().cast("array<struct<_r:int,road_id:string>>")),
                             lambda x: ~x["road_id"].eqNullSafe(via_id)), 1, 3),
            lambda x: x["road_id"])
        return F.struct(F.lit(kind).alias("route_type"), F.lit(ROUTE_TYPES.index(kind)).alias("kind_order"),
                        via_id.alias("via_road"), m["km"].alias("km"), m["speed"].alias("speed"),
                        m["delay"].alias("delay"), m["risk"].alias("risk"), m["travel"].alias("travel"),
                        m["total"].alias("total"), avoid.alias("avoid_roads"))

    fast_ok = F.col("fast").isNotNull()
    safe_ok = F.col("safe").isNotNull() & ~F.col("safe")["road_id"].eqNullSafe(F.col("fast")["road_id"])
    routes = F.array_compact(F.array(
        route("direct", [f, t], 0, F.lit(None).cast("string")),
        F.when(fast_ok, route("fast", [f, via("fast"), t], 1, F.col("fast")["road_id"])),
        F.when(safe_ok, route("safe", [f, via("safe"), t], 1, F.col("safe")["road_id"]))))
    exploded = base.select("request_id", "from_district", "to_district", "direct_km",
                           F.inline(routes))
    raw = 1.2 * F.col("speed") - 1.5 * F.col("delay") - 0.8 * F.col("risk")
    by_req = Window.partitionBy("request_id")
    scored = exploded.withColumn("_raw", raw).withColumn("_lo", F.min("_raw").over(by_req)) \
        .withColumn("_hi", F.max("_raw").over(by_req))
    scored = scored.withColumn(
        "score", round_half_up(100 * (F.col("_raw") - F.col("_lo")) / F.greatest(F.lit(1e-6), F.col("_hi") - F.col("_lo")), 1))
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy(F.desc("score"), F.asc("kind_order")))
    advice = (F.when((F.col("speed") < 18) | (F.col("risk") > 70), "avoid_at_peak")
              .when(F.col("delay") > 18, "keep_backup").otherwise("preferred"))
    return scored.select("*", rank.alias("rank"), advice.alias("advice"))


def route_suggestions(trips: DataFrame, roads: DataFrame) -> DataFrame:
    r = route_options(trips, roads)
    return r.select(
        "request_id", F.concat(F.lit("R"), F.col("rank").cast("string")).alias("route_id"), "route_type",
        "via_road", round_half_up("km", 2).alias("distance_km"), round_half_up("travel", 2).alias("travel_minutes"),
        round_half_up("delay", 2).alias("delay_minutes"), round_half_up("total", 2).alias("total_minutes"),
        round_half_up("risk", 2).alias("risk"), "score", "advice", "avoid_roads")


def route_estimate(trips: DataFrame, roads: DataFrame) -> DataFrame:
    r = route_options(trips, roads, allow_equal_ends=True).filter(F.col("rank") == 1)
    return r.select("request_id", "route_type", "via_road", round_half_up("total", 2).alias("total_minutes"),
                    "from_district", "to_district", round_half_up("direct_km", 2).alias("direct_km"))


# Radius of the "nearby" candidate tier for next-road advice (km).
NEXT_ROAD_RADIUS_KM = 5.0
MIN_TIER_SIZE = 5


def next_roads(positions: DataFrame, roads: DataFrame, forecast: DataFrame | None = None,
               k: int = 6) -> DataFrame:
    """The best roads to take next from each requester's current road.

    `positions` holds (request_id, road_id, horizon), the horizon in minutes. Candidates come from the first
    tier that applies: within 5 km if at least five roads, the same district if
    at least five, within 5 km if any, the same district if any, else all other
    roads. `forecast` (road_id, horizon, probability, delay) is optional; without
    it the probability and delay come from the current readings. Requests from one road with one
    horizon have the same answer, which is worked out once.
    """
    spot = F.struct("road_id", "horizon").alias("spot")
    here = positions.select(spot, "road_id", "horizon").distinct().join(roads.select("road_id", F.col("lat").alias("h_lat"), F.col("lng").alias("h_lng"),
                                       F.col("district").alias("h_district")), "road_id") \
        .withColumnRenamed("road_id", "from_id")
    r = roads.select("road_id", "district", "lat", "lng", "avg_speed", "status", "risk_score",
                     "weather_condition", "estimated_delay")
    banded = r.select("*", F.explode(F.array(*[F.floor(F.col("lat") / F.lit(NEXT_ROAD_RADIUS_KM / KM_PER_LAT_DEGREE)) + d
                                               for d in (-1, 0, 1)])).alias("_band"))
    near = (here.withColumn("_band", F.floor(F.col("h_lat") / F.lit(NEXT_ROAD_RADIUS_KM / KM_PER_LAT_DEGREE)))
            .join(banded, "_band").drop("_band")
            .withColumn("km", haversine_km("h_lat", "h_lng", "lat", "lng"))
            .filter((F.col("km") <= NEXT_ROAD_RADIUS_KM) & (F.col("road_id") != F.col("from_id")))
            .withColumn("tier_near", F.lit(True)))
    same = (here.join(r, here["h_district"] == r["district"]).filter(F.col("road_id") != F.col("from_id"))
            .withColumn("km", haversine_km("h_lat", "h_lng", "lat", "lng")).withColumn("tier_near", F.lit(False)))
    pool = near.unionByName(same)
    sizes = pool.groupBy("spot").agg(
        F.count_distinct(F.when(F.col("tier_near"), F.col("road_id"))).alias("n_near"),
        F.count_distinct(F.when(~F.col("tier_near"), F.col("road_id"))).alias("n_same"))
    tier = (F.when(F.col("n_near") >= MIN_TIER_SIZE, "near").when(F.col("n_same") >= MIN_TIER_SIZE, "same")
            .when(F.col("n_near") > 0, "near").when(F.col("n_same") > 0, "same"))
    chosen = pool.join(sizes.select("spot", tier.alias("tier")), "spot") \
        .filter(((F.col("tier") == "near") & F.col("tier_near")) | ((F.col("tier") == "same") & ~F.col("tier_near")))
    lonely = here.join(sizes, "spot", "left_anti")
    rest = (lonely.join(r, r["road_id"] != lonely["from_id"])
            .withColumn("km", haversine_km("h_lat", "h_lng", "lat", "lng")).withColumn("tier_near", F.lit(False))
            .withColumn("tier", F.lit("all")))
    cands = chosen.unionByName(rest).dropDuplicates(["spot", "road_id"])
    h = F.col("horizon").cast("double")
    if forecast is not None:
        fc = forecast.select("road_id", "horizon", F.col("probability").alias("_fp"), F.col("delay").alias("_fd"))
        cands = cands.join(fc, ["road_id", "horizon"], "left")
    else:
        cands = cands.withColumn("_fp", F.lit(None).cast("double")).withColumn("_fd", F.lit(None).cast("double"))
    speed, risk = F.col("avg_speed"), F.col("risk_score")
    rf = clamp(risk / 100.0)
    text = F.lower(F.coalesce(F.col("weather_condition"), F.lit("")))
    wet = text.contains("rain") | text.contains("storm") | text.contains("drizzle")
    p_own = clamp(clamp((40.0 - speed) / 40.0) + 0.35 * rf
                  + F.when(F.col("status") == "congested", 0.18).when(F.col("status") == "slow", 0.08).otherwise(0.0)
                  + F.when(wet, 0.08).otherwise(0.0), 0.01, 0.99)
    p = F.when(F.col("_fp").isNotNull(), clamp(F.col("_fp"), 0.01, 0.99)).otherwise(p_own)
    sp = clamp((35.0 - speed) / 35.0)
    congested = F.col("status") == "congested"
    now = F.least(F.greatest(F.col("estimated_delay"), F.lit(0.0)), F.greatest(F.lit(5.0), 0.8 * h))
    sf = F.when(congested, 0.14).when(F.col("status") == "slow", 0.06).otherwise(0.0)
    cap = F.when(congested, h * 1.25).otherwise(h * 0.9)
    d_own = F.least(F.greatest(h * (0.04 + 0.28 * F.col("_p") + 0.22 * sp) + 0.35 * now + 0.12 * h * rf + h * sf,
                               F.lit(0.3)), cap)
    d = F.when(F.col("_fd").isNotNull(), F.least(F.greatest(F.col("_fd"), F.lit(0.3)), 1.25 * h)).otherwise(d_own)
    scored = cands.withColumn("_p", p).withColumn("_d", d)
    by_req = Window.partitionBy("spot")
    max_speed = F.greatest(F.lit(1.0), F.max("avg_speed").over(by_req))
    max_risk = F.greatest(F.lit(1.0), F.max("risk_score").over(by_req))
    max_km = F.greatest(F.lit(1.0), F.max("km").over(by_req))
    km_ratio = F.when(F.col("km").isNull(), 0.5).otherwise(clamp(F.col("km") / max_km))
    score = F.round(100 * clamp(0.40 * (1 - F.col("_p")) + 0.24 * clamp(speed / max_speed)
                                + 0.18 * (1 - clamp(F.col("_d") / (1.25 * h)))
                                + 0.12 * (1 - clamp(risk / max_risk)) + 0.06 * (1 - km_ratio)
                                - F.when(congested, 0.10).when(F.col("status") == "slow", 0.03).otherwise(0.0)), 0)
    reason = (F.when((speed >= 35) & (F.col("_p") <= 0.35), "fast_and_clear")
              .when(F.col("_d") <= 0.35 * h, "low_delay")
              .when(F.col("district") == F.col("h_district"), "same_district").otherwise("low_probability"))
    out = scored.select("spot", "from_id", "road_id", "tier", score.cast("int").alias("score"),
                        reason.alias("reason"), round_half_up("km", 2).alias("distance_km"),
                        round_half_up("_p", 4).alias("probability"), round_half_up("_d", 1).alias("delay"))
    w = Window.partitionBy("spot").orderBy(F.desc("score"), F.asc("road_id"))
    best = out.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return positions.select("request_id", spot).distinct().join(best, "spot").drop("spot")
