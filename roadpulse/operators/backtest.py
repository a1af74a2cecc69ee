"""Forecasts from past observations, compared with what was observed later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .forecast import HORIZON_MINUTES, forecast, outcome_columns

WITHIN_SECONDS = 600  # how long after the forecast time an observation counts as its outcome


def next_within(questions: DataFrame, events: DataFrame, within_seconds: int) -> DataFrame:
    """Each question with the first event of its `key` in [at, at + within_seconds], as the struct `event`.

    Both have `key` and `at` (microseconds); `events` has a unique `id` too, and the
    lowest one wins at equal times. A question without such an event has null.

    Time is cut into pieces as long as the interval. An event belongs to its own
    piece and the one before, where it can answer; a question to its own. Sorted
    backwards, the event next to a question is the last one seen before it. So a key
    with very many rows is spread over its pieces, and no pair of rows is built.
    """
    width = within_seconds * 1_000_000
    piece = F.floor(F.col("at") / width)
    columns = [c for c in questions.columns if c not in ("key", "at")]
    asked = questions.select("key", "at", piece.alias("piece"), F.struct(*columns).alias("question"))
    known = events.select("key", "at", F.explode(F.array(piece, piece - 1)).alias("piece"), F.struct(*events.columns).alias("event"))
    both = asked.unionByName(known, allowMissingColumns=True)
    backwards = Window.partitionBy("key", "piece").orderBy(
        F.col("at").desc(), F.col("question").isNotNull(), F.col("event.id").desc())
    found = both.withColumn("event", F.last("event", ignorenulls=True).over(backwards)).where("question IS NOT NULL")
    return found.select("key", "at", "question.*", F.when(F.col("event.at") <= F.col("at") + width, F.col("event")).alias("event"))


def backtest(obs: DataFrame) -> DataFrame:
    """For each horizon: forecasts made from every observation, those with an outcome, and how well they agree.

    Each observation is taken as its road's state at its time. The outcome is the
    road's next observation within ten minutes from the forecast time on.
    """
    made = forecast(obs).select(
        F.col("road_id").alias("key"), (F.unix_micros("event_time") + F.col("h").cast("bigint") * 60_000_000).alias("at"),
        F.col("h").cast("int").alias("horizon"), *outcome_columns())
    events = obs.select(F.col("road_id").alias("key"), F.unix_micros("event_time").alias("at"), F.col("obs_id").alias("id"), "status")
    came, said = F.col("event.status") == "congested", F.col("predicted_status") == "congested"
    checked = F.col("event").isNotNull()
    figures = next_within(made, events, WITHIN_SECONDS).groupBy("horizon").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count_if(checked).alias("checked"), F.count_if(checked & said).alias("predicted"),
        F.count_if(came).alias("actual"), F.count_if(came & said).alias("hits"), F.count_if(came == said).alias("right"),
        F.avg(F.when(checked, F.pow(F.col("probability") - came.cast("int"), F.lit(2)))).alias("brier"))
    horizons = obs.sparkSession.createDataFrame([(h,) for h in HORIZON_MINUTES], "horizon int")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("forecasts", "checked", "predicted", "actual", "hits")]
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    return horizons.join(F.broadcast(figures), "horizon", "left").select(
        "horizon", *counts, share("right", "checked").alias("accuracy"), share("hits", "predicted").alias("precision"),
        share("hits", "actual").alias("recall"), "brier")
