"""Congestion forecasts per road and horizon, and the views built on them.

The snapshot holds one row per road, so a forecast is one narrow projection
over `roads x horizons` (the three horizons are an inline array, exploded per
road: no join). The reports over the forecast aggregate per horizon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import clamp, round_half_up, weather_severity

# Horizon constants: minutes, multiplier m, congested threshold Tc, boost b,
# speed weight k. Th = Tc + 0.18 and Tm = 0.65 * Tc.
HORIZONS = (
    (10, 1.00, 0.30, 0.01, 0.05),
    (30, 1.18, 0.27, 0.03, 0.10),
    (60, 1.35, 0.24, 0.05, 0.16),
)
HORIZON_MINUTES = tuple(h[0] for h in HORIZONS)


def horizon_constants(horizon: int) -> dict:
    for h, m, tc, b, k in HORIZONS:
        if h == horizon:
            return {"h": h, "m": m, "tc": tc, "th": tc + 0.18, "tm": 0.65 * tc, "b": b, "k": k}
    raise ValueError(f"horizon must be one of {HORIZON_MINUTES}, got {horizon!r}")


def _horizon_array(horizons) -> Column:
    rows = []
    for h in horizons:
        c = horizon_constants(h)
        rows.append(F.struct(F.lit(c["h"]).alias("h"), F.lit(c["m"]).alias("m"),
                             F.lit(c["tc"]).alias("tc"), F.lit(c["th"]).alias("th"),
                             F.lit(c["tm"]).alias("tm"), F.lit(c["b"]).alias("b"),
                             F.lit(c["k"]).alias("k")))
    return F.array(*rows)


def model_free_probability(speed) -> Column:
    """P(congested) from speed alone: clamp((40 - speed) / 40)."""
    s = F.col(speed) if isinstance(speed, str) else speed
    return clamp((F.lit(40.0) - s) / F.lit(40.0))


def _delay(p: Column, sp: Column, rf: Column, w: Column) -> Column:
    h = F.col("h").cast("double")
    congested = F.col("status") == "congested"
    now = F.least(F.greatest(F.col("estimated_delay"), F.lit(0.0)), F.greatest(F.lit(5.0), 0.8 * h))
    sf = F.when(congested, 0.14).when(F.col("status") == "slow", 0.06).otherwise(0.0)
    cap = F.when(congested, h * 1.25).otherwise(h * 0.9)
    raw = h * (0.04 + 0.28 * p + 0.22 * sp) + 0.35 * now + 0.12 * h * rf + 0.06 * h * w + h * sf
    return round_half_up(F.least(F.greatest(raw, F.lit(0.3)), cap), 1)


def forecast(roads: DataFrame, scored: DataFrame | None = None, horizons=HORIZON_MINUTES) -> DataFrame:
    """Per road and horizon: unrounded p, thresholds, factors and delay.

    `scored` carries (road_id, probability) from the congestion model; without
    it the model-free probability from speed is used.
    """
    base = roads
    if scored is not None:
        base = roads.join(scored.select("road_id", F.col("probability").alias("q")), "road_id", "left")
        q = F.coalesce(F.col("q"), model_free_probability("avg_speed"))
    else:
        q = model_free_probability("avg_speed")
    speed, risk = F.col("avg_speed"), F.col("risk_score")
    w = weather_severity(F.col("weather_condition"))
    sp = clamp((F.lit(55.0) - speed) / F.lit(55.0))
    rf = clamp(risk / F.lit(100.0))
    status = F.col("status")
    trend = (F.when((status == "congested") | (speed < 22), 0.24)
             .when((status == "slow") | (speed < 42), 0.12)
             .when(speed < 50, 0.05).otherwise(0.0)
             + F.when(risk > 65, 0.10).when(risk > 45, 0.06).otherwise(0.0)
             + 0.08 * w)
    exploded = base.select("*", q.alias("q0"), w.alias("w"), sp.alias("sp"), rf.alias("rf"),
                           trend.alias("trend"), F.inline(_horizon_array(horizons)))
    base_p = clamp(F.pow(clamp(F.col("q0"), 0.001, 0.999), 0.55), 0.01, 0.995)
    p = clamp(base_p * F.col("m") + F.col("trend") * (F.col("m") - 0.82) + F.col("k") * F.col("sp")
              + 0.06 * F.col("rf") + 0.05 * F.col("w") + F.col("b"), 0.01, 0.995)
    out = exploded.withColumn("p", p)
    return out.withColumn("delay", _delay(F.col("p"), F.col("sp"), F.col("rf"), F.col("w")))


def outcome_columns() -> list[Column]:
    """The rounded probability and the status it predicts."""
    p = F.col("p")
    return [round_half_up(p, 4).alias("probability"),
            F.when(p >= F.col("tc"), "congested").otherwise("normal").alias("predicted_status")]


def forecast_congestion(fc: DataFrame) -> DataFrame:
    p = F.col("p")
    return fc.select(
        "road_id", F.col("h").cast("int").alias("horizon"), *outcome_columns(),
        F.when(p >= F.col("th"), "High").when(p >= F.col("tm"), "Moderate").otherwise("Low")
        .alias("predicted_level"))


def forecast_delay(fc: DataFrame) -> DataFrame:
    d = F.col("delay")
    return fc.select("road_id", F.col("h").cast("int").alias("horizon"), d.alias("delay"),
                     round_half_up(0.78 * d, 1).alias("delay_low"),
                     round_half_up(1.28 * d + 1, 1).alias("delay_high"))


def _explain_columns() -> list:
    p, th, tc, tm = F.col("p"), F.col("th"), F.col("tc"), F.col("tm")
    h = F.col("h").cast("double")
    conf = F.abs(p - 0.5) * 2
    speed_impact = clamp((F.lit(45.0) - F.col("avg_speed")) / F.lit(45.0))
    return [
        F.when(conf >= 0.55, "high").when(conf >= 0.30, "medium").otherwise("low").alias("confidence"),
        F.when(p >= th, "very_high").when(p >= tc, "high").when(p >= tm, "medium")
        .when(p >= F.greatest(F.lit(0.05), 0.75 * tm), "low").otherwise("very_low").alias("severity"),
        F.when((p >= th) | (F.col("delay") >= 1.15 * h), "avoid").when(p >= tc, "reroute")
        .when(p >= tm, "watch").otherwise("stable").alias("advice"),
        F.when(speed_impact + F.col("rf") > 1, "slow_and_risky").when(F.col("w") > 0.5, "weather")
        .otherwise("stable").alias("reason"),
        round_half_up(speed_impact, 3).alias("speed_impact"),
        round_half_up(F.col("rf"), 3).alias("risk_impact"),
        round_half_up(F.col("w"), 3).alias("weather_impact"),
    ]


def explain_forecast(fc: DataFrame) -> DataFrame:
    return fc.select("road_id", F.col("h").cast("int").alias("horizon"), *_explain_columns())


def heuristic_forecast(roads: DataFrame, horizons=HORIZON_MINUTES) -> DataFrame:
    """The dashboard's model-free forecast with its own constants."""
    speed, risk = F.col("avg_speed"), F.col("risk_score")
    text = F.lower(F.coalesce(F.col("weather_condition"), F.lit("")))
    rain_or_storm = text.contains("rain") | text.contains("storm")
    wet = rain_or_storm | text.contains("drizzle")
    w = F.when(wet, 1.0).otherwise(0.0)
    sp = clamp((F.lit(55.0) - speed) / F.lit(55.0))
    rf = clamp(risk / F.lit(100.0))
    p0 = clamp(clamp((F.lit(50.0) - speed) / F.lit(50.0)) + risk / 200.0
               + F.when(rain_or_storm, 0.15).otherwise(0.0), 0.001, 0.999)
    ex = roads.select("*", w.alias("w"), sp.alias("sp"), rf.alias("rf"), p0.alias("p0"),
                      wet.alias("wet"), F.inline(_horizon_array(horizons)))
    p = clamp(F.pow(F.col("p0"), 0.55) + F.col("k") * F.col("sp") + 0.06 * F.col("rf")
              + 0.05 * F.col("w") + F.col("b"), 0.01, 0.995)
    ex = ex.withColumn("p", p)
    ex = ex.withColumn("delay", _delay(F.col("p"), F.col("sp"), F.col("rf"), F.col("w")))
    d = F.col("delay")
    return ex.select(
        "road_id", F.col("h").cast("int").alias("horizon"), F.col("p").alias("probability"), d.alias("delay"),
        round_half_up(0.75 * d, 1).alias("delay_low"), round_half_up(1.35 * d + 0.8, 1).alias("delay_high"),
        F.when(F.col("p") >= F.col("th"), "high").when(F.col("p") >= F.col("tm"), "medium")
        .otherwise("low").alias("confidence"),
        F.when(speed < 20, "slow_and_risky").when(F.col("wet"), "weather").otherwise("stable").alias("reason"),
        clamp((F.lit(35.0) - speed) / F.lit(35.0)).alias("speed_impact"),
        F.col("rf").alias("risk_impact"))


def forecast_table(fc: DataFrame) -> DataFrame:
    """One row per road and horizon with everything the views read."""
    p = F.col("p")
    return fc.select(
        "road_id", F.col("h").cast("int").alias("horizon"), round_half_up(p, 4).alias("probability"),
        F.when(p >= F.col("tc"), "congested").otherwise("normal").alias("predicted_status"),
        "delay", "risk_score", "tc", "tm", *_explain_columns())


def forecast_kpis(table: DataFrame) -> DataFrame:
    """Per horizon: counts, mean probability and a trimmed mean delay."""
    by_h = Window.partitionBy("horizon")
    ranked = table.select(
        "horizon", "probability", "predicted_status", "delay",
        F.row_number().over(by_h.orderBy("delay", "road_id")).alias("_pos"),
        F.count(F.lit(1)).over(by_h).alias("_n"))
    cut = F.floor(F.col("_n") / 10)
    kept = (F.col("_pos") > cut) & (F.col("_pos") <= F.col("_n") - cut)
    return ranked.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("roads"),
        F.count_if(F.col("predicted_status") == "congested").alias("congested"),
        F.count_if(F.col("probability") < 0.2).alias("low_p"),
        F.count_if(F.col("probability") >= 0.7).alias("high_p"),
        round_half_up(100 * F.avg("probability"), 1).alias("mean_p_pct"),
        round_half_up(F.avg(F.when(kept, F.col("delay"))), 1).alias("trimmed_delay"))


# Left-closed bins of 100 * probability; the last one includes 100.
PROBABILITY_BINS = ("0-20", "20-40", "40-60", "60-80", "80-100")


def probability_histogram(table: DataFrame, examples: int = 5) -> DataFrame:
    pct = F.col("probability") * 100
    b = PROBABILITY_BINS
    binned = table.select("horizon", "road_id", F.when(pct < 20, b[0]).when(pct < 40, b[1])
                          .when(pct < 60, b[2]).when(pct < 80, b[3]).otherwise(b[4]).alias("bin"))
    w = Window.partitionBy("horizon", "bin").orderBy("road_id")
    counts = binned.groupBy("horizon", "bin").agg(F.count(F.lit(1)).alias("roads"))
    first = (binned.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= examples)
             .groupBy("horizon", "bin").agg(F.array_sort(F.collect_list("road_id")).alias("examples")))
    horizons = table.select("horizon").distinct()
    frame = horizons.select("horizon", F.explode(F.array(*[F.lit(x) for x in b])).alias("bin"))
    return (frame.join(counts, ["horizon", "bin"], "left").join(first, ["horizon", "bin"], "left")
            .select("horizon", "bin", F.coalesce("roads", F.lit(0)).cast("bigint").alias("roads"),
                    F.coalesce("examples", F.array().cast("array<string>")).alias("examples")))


def forecast_severity(table: DataFrame) -> DataFrame:
    by_h = Window.partitionBy("horizon")
    md = F.greatest(F.lit(1.0), F.max("delay").over(by_h))
    mr = F.greatest(F.lit(1.0), F.max("risk_score").over(by_h))
    score = 0.55 * F.col("probability") + 0.30 * F.col("delay") / md + 0.15 * F.col("risk_score") / mr
    grade = F.when(score >= 0.78, "critical").when(score >= 0.58, "danger").when(score >= 0.38, "medium") \
        .otherwise("safe")
    grade = F.when((grade == "safe") & (F.col("predicted_status") == "congested"), "medium").otherwise(grade)
    return table.select("road_id", "horizon", score.alias("score"), grade.alias("grade"))


def forecast_leaders(table: DataFrame, horizon: int = 30) -> DataFrame:
    t = table.filter(F.col("horizon") == horizon)
    boards = [("delay", F.col("delay"), True, 15), ("p_high", F.col("probability"), True, 10),
              ("p_low", F.col("probability"), False, 10)]
    parts = []
    for name, value, desc, k in boards:
        order = [value.desc() if desc else value.asc(), F.asc("road_id")]
        parts.append(t.select(F.lit(name).alias("board"),
                              F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                              "road_id", value.cast("double").alias("value"))
                     .filter(F.col("rank") <= k))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Sort orders of the forecast table search.
SEARCH_SORTS = {"p_desc": ("probability", True), "p_asc": ("probability", False),
                "delay": ("delay", True), "risk": ("risk_score", True)}


def search_forecast(table: DataFrame, horizon: int = 30, search: str = "", status: str = "all",
                    confidence: str = "all", sort: str = "p_desc", limit: int = 200) -> DataFrame:
    if sort not in SEARCH_SORTS:
        raise ValueError(f"unknown sort {sort!r}; expected one of {sorted(SEARCH_SORTS)}")
    t = table.filter(F.col("horizon") == horizon)
    needle = (search or "").strip().lower()
    if needle:
        t = t.filter(F.lower(F.col("road_id")).contains(needle))
    if status != "all":
        t = t.filter(F.col("predicted_status") == status)
    if confidence != "all":
        t = t.filter(F.col("confidence") == confidence)
    col, desc = SEARCH_SORTS[sort]
    w = Window.orderBy(F.col(col).desc() if desc else F.col(col).asc(), F.asc("road_id"))
    return (t.select(F.row_number().over(w).cast("int").alias("rank"), "road_id", "probability",
                     "predicted_status", "confidence", "delay", "risk_score")
            .filter(F.col("rank") <= limit))


def forecast_insights(table: DataFrame) -> DataFrame:
    agg = table.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("predicted_status") == "congested").alias("_c"))
    # the leader of each horizon; ties go to the smallest road id
    w_p = Window.partitionBy("horizon").orderBy(F.desc("probability"), F.asc("road_id"))
    w_d = Window.partitionBy("horizon").orderBy(F.desc("delay"), F.asc("road_id"))
    top_p = table.withColumn("_r", F.row_number().over(w_p)).filter("_r = 1") \
        .select("horizon", F.col("road_id").alias("likeliest_road"), F.col("probability").alias("top_probability"))
    top_d = table.withColumn("_r", F.row_number().over(w_d)).filter("_r = 1") \
        .select("horizon", F.col("road_id").alias("most_delayed_road"), F.col("delay").alias("top_delay"))
    share = (F.col("_c") / F.col("_n")).alias("congested_share")
    return (agg.select("horizon", share).join(top_p, "horizon").join(top_d, "horizon")
            .select("horizon", "likeliest_road", "top_probability", "most_delayed_road", "top_delay",
                    "congested_share", (F.col("congested_share") > 0.35).alias("warning")))


def enrich_forecast(congestion: DataFrame, roads: DataFrame) -> DataFrame:
    r = roads.select("road_id", "avg_speed", "vehicle_count", "weather_condition", "risk_score")
    return congestion.join(r, "road_id", "left").select(
        "road_id", "horizon", "probability",
        F.coalesce("avg_speed", F.lit(0.0)).alias("avg_speed"),
        F.coalesce("vehicle_count", F.lit(0)).cast("int").alias("vehicle_count"),
        F.coalesce("weather_condition", F.lit("Unknown")).alias("weather_condition"),
        F.coalesce("risk_score", F.lit(0.0)).alias("risk_score"))


def top_alerts(table: DataFrame, horizon: int = 10, k: int = 8) -> DataFrame:
    c = horizon_constants(horizon)
    floor_p = round(max(c["tm"], c["tc"] - 0.03), 4)
    t = table.filter((F.col("horizon") == horizon) & (F.col("probability") >= F.lit(floor_p)))
    w = Window.orderBy(F.desc("probability"), F.asc("road_id"))
    return (t.select(F.row_number().over(w).cast("int").alias("rank"), "road_id", "probability", "delay",
                     "advice").filter(F.col("rank") <= k))
