"""The split, the classifier and its evaluation."""

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import model as ml
from roadpulse.operators.ordering import sum_before
from roadpulse.plans import training


def test_stratified_split_counts(spark, tiny):
    split = training.stratified_split(spark, tiny).cache()
    again = training.stratified_split(spark, tiny)
    counts = split.groupBy("congestion_flag").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in counts:
        assert abs(r.t - round(0.2 * r.n)) <= 1
    assert sorted(split.filter("split = 'test'").select("obs_id").collect()) == \
        sorted(again.filter("split = 'test'").select("obs_id").collect())
    train = split.filter("split = 'train'")
    neg = train.filter("congestion_flag = 0").count()
    pos = train.filter("congestion_flag = 1").count()
    weights = {r.congestion_flag: r.weight for r in split.select("congestion_flag", "weight").distinct().collect()}
    assert weights[0] == 1.0
    assert weights[1] == pytest.approx(neg / pos)


def test_trained_model_separates_classes(spark, tiny):
    scored = training.train_congestion_model(spark, tiny, force=True)
    report = ml.classification_report(scored, score="probability")
    auc = report.filter("metric = 'roc_auc'").first().value
    assert auc >= 0.99
    imp = training.feature_importance(spark, tiny).orderBy("rank").collect()
    assert len(imp) == 11
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert imp[0].feature in ml.SPEED_FEATURES


def test_one_class_gives_constant_model(spark):
    rows = [(i, 0, float(i % 7 + 30)) for i in range(40)]
    df = ml.engineer_features(spark.createDataFrame(rows, "obs_id long, congestion_flag int, speed_kmph double"))
    model = ml.train_congestion_model(df.withColumn("weight", F.lit(1.0)))
    assert model.algorithm == "constant"
    assert {r.probability for r in model.probability(df).collect()} == {0.0}
    with pytest.raises(ValueError):
        ml.train_congestion_model(df.filter("obs_id < 0").withColumn("weight", F.lit(1.0)))


def test_equal_rows_are_added_up_before_training(spark):
    """The trees see a number of rows that the bins bound, and every row counts in it."""
    rows = spark.range(200_000).selectExpr("id AS obs_id", "id % 1000 / 10D AS speed_kmph", "id % 3 AS accident_severity",
                                           "int(id % 1000 < 200) AS congestion_flag", "IF(id % 1000 < 200, 4D, 1D) AS weight")
    train = ml.engineer_features(rows)
    bins = ml.feature_bins(train)
    got = ml.binned_rows(train, bins)
    assert got.count() < 110_000
    total = got.groupBy(ml.LABEL).agg(F.sum("rows").alias("rows"), F.sum("weight").alias("weight")).collect()
    assert {r[0]: (round(r.rows), round(r.weight)) for r in total} == {0: (160_000, 160_000), 1: (40_000, 160_000)}
    assert got.agg(F.max("rows")).first()[0] <= 2
    assert bins.transform(train).select("severity", "severity_bin").distinct().count() == 3


def test_report_auc_counts_ties_as_half(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)]
    df = spark.createDataFrame(rows, "congestion_flag int, score double")
    got = {(r.metric, r["class"]): r.value for r in ml.classification_report(df).collect()}
    assert got[("roc_auc", "all")] == pytest.approx((1 + 1 + 0.5 + 1) / 4)
    assert got[("accuracy", "all")] == pytest.approx(0.75)
    assert got[("precision", "1")] == pytest.approx(2 / 3)
    assert got[("support", "0")] == 2.0


def test_auc_of_many_distinct_scores(spark):
    """Scores that fill several ranges give what comparing all pairs gives."""
    rows = [(int(i * 7 % 11 < 4), (i * 37 % 400 // 2) / 200 + (i * 7 % 11 < 4) * 0.2) for i in range(400)]
    df = spark.createDataFrame(rows, "congestion_flag int, score double").repartition(7)
    high, low = ([s for y, s in rows if y == label] for label in (1, 0))
    expected = sum((a > b) + 0.5 * (a == b) for a in high for b in low) / (len(high) * len(low))
    assert ml.classification_report(df).filter("metric = 'roc_auc'").first().value == pytest.approx(expected)


def test_sum_before_adds_up_all_lower_rows(spark):
    df = spark.range(1000).selectExpr("(id * 389) % 1000 AS place", "id % 7 AS n")
    total = 0
    for row in sum_before(df, "place", "n", "before").orderBy("place").collect():
        assert row.before == total
        total += row.n
    assert sum_before(df.where("false"), "place", "n", "before").count() == 0


def test_target_gate_names_the_broken_rule(spark):
    good = (30.0, "Moderate", 0, 2.0, 5.0)
    columns = "speed_kmph double, congestion_level string, congestion_flag int, delay_minutes double, travel_minutes double"
    assert ml.enforce_training_targets(spark.createDataFrame([good], columns)).first().passed
    with pytest.raises(ml.TrainingTargetError, match="travel_below_delay"):
        ml.enforce_training_targets(spark.createDataFrame([good, (30.0, "Moderate", 0, 6.0, 5.0)], columns))
    with pytest.raises(ml.TrainingTargetError, match="congestion_flag"):
        ml.enforce_training_targets(spark.createDataFrame([good], columns).drop("congestion_flag"))
