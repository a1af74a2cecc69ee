"""Forecast queries over the road snapshot: congestion probability, delay,
explanations and the dashboard views, per road and horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_iso_timestamp
from ..operators import backtest as bt
from ..operators import forecast as fc
from ..operators import model as ml
from ..operators.observations import normalize_observations
from .common import DEFAULT_AS_OF, ROAD_COLUMNS, roads, table
from .training import saved_model


def _forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fc.forecast(roads(spark, root, as_of))


def _table(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fc.forecast_table(_forecast(spark, root, as_of))


def score_congestion(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ml.score_congestion(roads(spark, root, as_of))


def forecast_congestion(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fc.forecast_congestion(_forecast(spark, root, as_of))


def forecast_delay(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fc.forecast_delay(_forecast(spark, root, as_of))


def explain_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fc.explain_forecast(_forecast(spark, root, as_of))


def heuristic_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fc.heuristic_forecast(roads(spark, root, as_of))


def forecast_kpis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fc.forecast_kpis(_table(spark, root, as_of))


def probability_histogram(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fc.probability_histogram(_table(spark, root, as_of))


def forecast_severity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fc.forecast_severity(_table(spark, root, as_of))


def forecast_leaders(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, horizon: int = 30) -> DataFrame:
    return fc.forecast_leaders(_table(spark, root, as_of), horizon)


def search_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, horizon: int = 30,
                    search: str = "", status: str = "all", confidence: str = "all",
                    sort: str = "p_desc") -> DataFrame:
    return fc.search_forecast(_table(spark, root, as_of), horizon, search, status, confidence, sort)


def forecast_insights(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fc.forecast_insights(_table(spark, root, as_of))


def enrich_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    snap = roads(spark, root, as_of)
    return fc.enrich_forecast(fc.forecast_congestion(fc.forecast(snap)), snap)


def top_alerts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, horizon: int = 10, k: int = 8) -> DataFrame:
    return fc.top_alerts(_table(spark, root, as_of), horizon, k)


def forecast_with_model(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Congestion forecast of every road from the saved classifier, which is trained only if none is saved."""
    snapshot = roads(spark, root, as_of, materialize=True, columns=ROAD_COLUMNS + ml.CONDITIONS)
    scored = ml.score_congestion(snapshot, saved_model(spark, root))
    return fc.forecast(snapshot, scored).select(
        "road_id", F.col("h").cast("int").alias("horizon"), "avg_speed", F.col("q0").alias("model_probability"),
        *fc.outcome_columns())


def forecast_backtest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How forecasts made from every past observation agree with what was observed later."""
    raw = table(spark, root, "vehicle_obs").where(parse_iso_timestamp("timestamp").isNotNull())
    return bt.backtest(normalize_observations(raw, as_of, compute_once=False))
