"""Training-table queries: the target gate, features, the split, the trained
classifier and its hold-out quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ahead
from ..operators import model as ml
from ..session import materialize
from ..sources.stores import complete_versions, next_version
from .common import kept_for
from .offline import ahead_inputs, unified


def validate_training_targets(spark: SparkSession, root: str) -> DataFrame:
    """Counts of rows that break a target rule; fails if there are any."""
    return ml.enforce_training_targets(unified(spark, root))


def engineer_features(spark: SparkSession, root: str) -> DataFrame:
    return ml.engineer_features(unified(spark, root)).select("obs_id", *ml.FEATURES)


def stratified_split(spark: SparkSession, root: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """The split reads its input twice (histogram, then assignment), so the
    training rows are written once first."""
    rows = materialize(unified(spark, root).select("obs_id", ml.LABEL), "training-rows")
    return ml.stratified_split(rows, test, seed).select("obs_id", ml.LABEL, "split", "weight")


def _split_features(spark: SparkSession, root: str) -> DataFrame:
    table = materialize(unified(spark, root), "training-table")
    ml.enforce_training_targets(table)
    return ml.stratified_split(ml.engineer_features(table).select("obs_id", ml.LABEL, *ml.FEATURES))


def _newest_model(spark: SparkSession, folder: str) -> ml.CongestionModel | None:
    versions = complete_versions(spark, folder, "meta/")
    return ml.CongestionModel.load(spark, f"{folder}/version={versions[-1]}") if versions else None


def _save_model(spark: SparkSession, model: ml.CongestionModel, folder: str) -> None:
    model.save(spark, f"{folder}/version={next_version(complete_versions(spark, folder, 'meta/'))}")


def _train(spark: SparkSession, root: str, split: DataFrame) -> ml.CongestionModel:
    """Train the classifier, and save it as the newest one for the tables below `root`."""
    model = ml.train_congestion_model(split.filter(F.col("split") == "train"))
    _save_model(spark, model, kept_for(spark, root, "congestion-model"))
    return model


def saved_model(spark: SparkSession, root: str) -> ml.CongestionModel:
    """The classifier saved for the tables below `root`. One is trained, and saved, only if there is none."""
    return (_newest_model(spark, kept_for(spark, root, "congestion-model"))
            or _train(spark, root, materialize(_split_features(spark, root), "training-split")))


def train_congestion_model(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Train (or reuse) the classifier and score the held-out rows."""
    split = materialize(_split_features(spark, root), "training-split")
    saved = None if force else _newest_model(spark, kept_for(spark, root, "congestion-model"))
    model = saved or _train(spark, root, split)
    test = split.filter(F.col("split") == "test")
    return model.probability(test).select("obs_id", ml.LABEL, "probability")


def feature_importance(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    if force:
        return _train(spark, root, materialize(_split_features(spark, root), "training-split")).importances(spark)
    return saved_model(spark, root).importances(spark)


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out report of the model-free score over every training row."""
    rows = unified(spark, root).select(ml.LABEL, ml.model_free_probability("speed_kmph").alias("score"))
    return ml.classification_report(rows)


def train_ahead_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Train a model that forecasts 30 minutes ahead on all but the latest dates, save it, and score those.

    Each training is saved below `folder` as the next version, for `saved_ahead_model`."""
    rows = materialize(ahead.split_by_date(ahead.ahead_features(*ahead_inputs(spark, root))), "ahead-features")
    model = ahead.train_ahead_model(rows.where("NOT held_out"))
    _save_model(spark, model, folder or kept_for(spark, root, "ahead-model"))
    return model.probability(rows.where("held_out")).select("obs_id", "event_time", "congested", "probability")


def saved_ahead_model(spark: SparkSession, folder: str) -> ml.CongestionModel:
    """The newest model that `train_ahead_model` saved below `folder`."""
    return _newest_model(spark, folder)
