"""The congestion classifier: target gate, features, split, training, scoring
and evaluation, on MLlib.

The label is `congestion_flag` (speed below 20 km/h) and speed is also a
feature, so a trained model separates the classes almost perfectly; label and
features are arguments for callers who want a harder target.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .forecast import model_free_probability
from .ordering import sum_before

FEATURES = ("speed", "temp", "humidity", "severity", "km", "speed_sq", "speed_inv",
            "heat_humidity", "accident_load", "low_speed_flag", "very_low_speed_flag")
SPEED_FEATURES = ("speed", "speed_sq", "speed_inv", "low_speed_flag", "very_low_speed_flag")
LABEL = "congestion_flag"
# What a model needs to know of a road besides its speed.
CONDITIONS = ("weather_temp_c", "humidity_pct", "accident_severity", "congestion_km")
REQUIRED_COLUMNS = ("speed_kmph", "congestion_level", LABEL, "delay_minutes", "travel_minutes")
TARGET_RULES = ("null_speed", "level_mismatch", "bad_delay", "bad_travel", "travel_below_delay")


class TrainingTargetError(ValueError):
    pass


def validate_training_targets(unified: DataFrame) -> DataFrame:
    """One row of rule-breaking counts and whether the table may be trained on."""
    missing = [c for c in REQUIRED_COLUMNS if c not in unified.columns]
    if missing:
        return unified.sparkSession.range(1).select(
            *[F.lit(None).cast("bigint").alias(c) for c in ("rows",) + TARGET_RULES],
            F.lit(False).alias("passed"))
    s = F.col("speed_kmph")
    expected = F.when(s < 20, "High").when(s < 40, "Moderate").otherwise("Low")
    delay, travel = F.col("delay_minutes"), F.col("travel_minutes")
    agg = unified.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(s.isNull()).alias("null_speed"),
        F.count_if(s.isNotNull() & ~F.col("congestion_level").eqNullSafe(expected)).alias("level_mismatch"),
        F.count_if(delay.isNull() | (delay < 0)).alias("bad_delay"),
        F.count_if(travel.isNull() | (travel < 0)).alias("bad_travel"),
        F.count_if(travel < delay).alias("travel_below_delay"))
    ok = F.lit(True)
    for r in TARGET_RULES:
        ok = ok & (F.col(r) == 0)
    return agg.select("*", ok.alias("passed"))


def enforce_training_targets(unified: DataFrame) -> DataFrame:
    """The report of `validate_training_targets`; fails naming the first broken rule."""
    missing = [c for c in REQUIRED_COLUMNS if c not in unified.columns]
    if missing:
        raise TrainingTargetError(f"missing required columns: {missing}")
    report = materialize(validate_training_targets(unified), "target-report")
    row = report.first()
    broken = [r for r in TARGET_RULES if row[r]]
    if broken:
        raise TrainingTargetError(f"training targets break rule {broken[0]!r} "
                                  f"({row[broken[0]]} of {row['rows']} rows)")
    return report


def engineer_features(df: DataFrame, speed: str = "speed_kmph", temp: str = "temp_used",
                      humidity: str = "humidity_used", severity: str = "accident_severity",
                      km: str = "accident_km") -> DataFrame:
    """The eleven model features; missing inputs take neutral defaults."""
    def col_or(name: str, default: float) -> Column:
        if name in df.columns:
            return F.coalesce(F.col(name).cast("double"), F.lit(default))
        return F.lit(default)

    s = F.greatest(F.lit(0.0), col_or(speed, 0.0))
    base = df.select("*", s.alias("speed"), col_or(temp, 30.0).alias("temp"),
                     col_or(humidity, 70.0).alias("humidity"),
                     col_or(severity, 0.0).alias("severity"), col_or(km, 0.0).alias("km"))
    return base.select(
        "*",
        (F.col("speed") * F.col("speed")).alias("speed_sq"),
        (F.lit(1.0) / (F.col("speed") + 1)).alias("speed_inv"),
        ((F.col("temp") / 40) * (F.col("humidity") / 100)).alias("heat_humidity"),
        (F.col("severity") * F.col("km")).alias("accident_load"),
        F.when(F.col("speed") < 20, 1).otherwise(0).alias("low_speed_flag"),
        F.when(F.col("speed") < 10, 1).otherwise(0).alias("very_low_speed_flag"))


def stratified_split(df: DataFrame, test: float = 0.2, seed: int = 42, label: str = LABEL,
                     key: str = "obs_id") -> DataFrame:
    """Mark rows 'train' or 'test' so each class holds round(test * n) test rows.

    Within a class, rows are ordered by a seeded hash of the key; the first
    round(test * n) rows are the test part. The order is never sorted as a
    whole: rows are counted per (class, hash bucket) on the top 16 bits of the
    hash, the small histogram locates the bucket where each class's test part
    ends, and only that bucket's rows are ranked to find the last test row. Every
    row is then compared with its class's last test row. `key` must be unique. The
    positive class gets weight negatives / positives of the training part.
    """
    h = F.xxhash64(F.col(key), F.lit(seed))
    hashed = df.select("*", h.alias("_h"), F.shiftright(h, 48).alias("_b"))
    hist = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    by_class = Window.partitionBy(label)
    hist = hist.select(
        label, "_b", "_c",
        F.coalesce(F.sum("_c").over(by_class.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_c").over(by_class).alias("_n"))
    hist = hist.withColumn("_target", F.round(F.lit(test) * F.col("_n")).cast("long"))
    edge = (hist.filter((F.col("_before") < F.col("_target")) & (F.col("_target") <= F.col("_before") + F.col("_c")))
            .select(label, F.col("_b").alias("_edge"), (F.col("_target") - F.col("_before")).alias("_need")))
    classes = hist.groupBy(label).agg(F.first("_n").alias("_n"), F.first("_target").alias("_target"))
    # one row per class, written once so the counts below do not recompute the input
    plan = materialize(classes.join(edge, label, "left"), "split-plan")
    place = F.struct("_h", key)
    last = (hashed.select(label, "_b", place.alias("_last")).join(F.broadcast(plan), label)
            .filter(F.col("_b") == F.col("_edge"))
            .withColumn("_r", F.row_number().over(Window.partitionBy(label).orderBy("_last")))
            .filter(F.col("_r") == F.col("_need")).select(label, "_last"))
    ends = F.broadcast(plan.select(label).join(last, label, "left"))
    split = hashed.join(ends, label).withColumn(
        "split", F.when(F.coalesce(place <= F.col("_last"), F.lit(False)), "test").otherwise("train"))
    train = plan.select(label, (F.col("_n") - F.col("_target")).alias("_train"))
    neg = train.filter(F.col(label) == 0).agg(F.sum("_train")).scalar()
    pos = train.filter(F.col(label) == 1).agg(F.sum("_train")).scalar()
    pos_weight = F.when(F.coalesce(pos, F.lit(0)) > 0, F.coalesce(neg, F.lit(0)).cast("double") / pos.cast("double")) \
        .otherwise(F.lit(1.0))
    return split.withColumn("weight", F.when(F.col(label) == 1, pos_weight).otherwise(F.lit(1.0))) \
        .drop("_h", "_b", "_last")


# Boosted-tree settings of the primary fit and of the fallback fit.
PRIMARY_TREES = {"maxIter": 300, "maxDepth": 6, "stepSize": 0.05, "subsamplingRate": 0.8,
                 "featureSubsetStrategy": "0.8"}
FALLBACK_TREES = {"maxIter": 200, "maxDepth": 5}
FALLBACK_LEAF = 10  # rows that a leaf of the fallback fit holds at least


# Bins of each feature: as many as the trees tell apart by default.
BINS = 32
# Each tree draws its share of the rows in blocks of equal rows. A block holds this share of all rows at most.
BLOCK = 1e-5


def _bin(feature: str) -> str:
    return f"{feature}_bin"


class CongestionModel:
    """A fitted pipeline, or a constant when training saw a single class."""

    def __init__(self, features, algorithm: str, pipeline: PipelineModel | None = None,
                 constant: float | None = None):
        self.features = list(features)
        self.algorithm = algorithm
        self.pipeline = pipeline
        self.constant = constant

    def probability(self, df: DataFrame) -> DataFrame:
        """Append `probability` = P(congested)."""
        if self.pipeline is None:
            return df.withColumn("probability", F.lit(float(self.constant)))
        scored = self.pipeline.transform(df)
        return scored.withColumn("probability", vector_to_array("probability")[1]) \
            .drop("features_vec", "rawPrediction", "prediction", *map(_bin, self.features))

    def importances(self, spark: SparkSession) -> DataFrame:
        if self.pipeline is None:
            values = [1.0 / len(self.features)] * len(self.features)
        else:
            values = self.pipeline.stages[-1].featureImportances.toArray().tolist()
        rows = list(zip(self.features, [float(v) for v in values]))
        df = spark.createDataFrame(rows, "feature string, importance double")
        w = Window.orderBy(F.desc("importance"), F.asc("feature"))
        return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to the new folder `path`. The description is written last."""
        if self.pipeline is not None:
            self.pipeline.write().save(f"{path}/pipeline")
        meta = {"features": self.features, "algorithm": self.algorithm, "constant": self.constant}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CongestionModel:
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        pipeline = PipelineModel.load(f"{path}/pipeline") if meta["constant"] is None else None
        return cls(meta["features"], meta["algorithm"], pipeline, meta["constant"])


def feature_bins(train: DataFrame) -> Bucketizer:
    """Splits each feature at its quantiles, into BINS bins at most. A quantile belongs to the bin below it,
    so a value that most rows share is told apart from all greater ones."""
    shares = [i / BINS for i in range(1, BINS)]
    found = train.agg(*[F.percentile_approx(F.col(f).cast("double"), shares).alias(f) for f in FEATURES]).first()
    splits = [[-math.inf, *sorted({math.nextafter(q, math.inf) for q in found[f]}), math.inf] for f in FEATURES]
    return Bucketizer(splitsArray=splits, inputCols=list(FEATURES), outputCols=[_bin(f) for f in FEATURES])


def binned_rows(train: DataFrame, bins: Bucketizer) -> DataFrame:
    """The rows of `train` added up where label and bins are equal, in blocks that hold no more than BLOCK of them.

    `rows` and `weight` are the sums of a block. The number of blocks is bounded by that of the bins and 1 / BLOCK."""
    equal = bins.transform(train).groupBy(LABEL, *[_bin(f) for f in FEATURES]).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("weight").alias("weight"))
    largest = F.greatest(F.lit(1.0), BLOCK * F.lit(train.count()))
    blocks = F.ceil(F.col("rows") / largest).cast("int")
    return equal.withColumns({"rows": F.col("rows") / blocks, "weight": F.col("weight") / blocks,
                              "_block": F.explode(F.sequence(F.lit(1), blocks))}).drop("_block")


def _fit(bins: Bucketizer, rows: DataFrame, weight: str, params: dict) -> PipelineModel:
    assembler = VectorAssembler(inputCols=[_bin(f) for f in FEATURES], outputCol="features_vec")
    gbt = GBTClassifier(labelCol=LABEL, featuresCol="features_vec", weightCol=weight, seed=42, **params)
    return PipelineModel([bins, assembler, gbt.fit(assembler.transform(rows))])


def train_congestion_model(train: DataFrame) -> CongestionModel:
    """Fit the classifier on feature rows with a label and a `weight` column.

    Trees tell rows apart by the bins of their features only. So equal rows are added up
    first, and the time of each tree depends on the number of bins, not of rows."""
    classes = [r[0] for r in train.select(LABEL).distinct().collect()]
    if not classes:
        raise ValueError("no training rows")
    if len(classes) == 1:
        return CongestionModel(FEATURES, "constant", constant=float(classes[0]))
    bins = feature_bins(train)
    rows = materialize(binned_rows(train, bins), "training-bins")
    try:
        return CongestionModel(FEATURES, "gbt", _fit(bins, rows, "weight", PRIMARY_TREES))
    except Exception:
        leaf = min(FALLBACK_LEAF / rows.agg(F.sum("rows")).first()[0], 0.49)
        trees = {**FALLBACK_TREES, "minWeightFractionPerNode": leaf}
        return CongestionModel(FEATURES, "gbt_fallback", _fit(bins, rows, "rows", trees))


def score_congestion(roads: DataFrame, model: CongestionModel | None = None) -> DataFrame:
    """P(congested) per road: the model's when given, else from speed alone."""
    if model is None:
        return roads.select("road_id", "avg_speed", model_free_probability("avg_speed").alias("probability"))
    # The snapshot writes a missing temperature or humidity as 0.
    roads = roads.select(*[F.nullif(c, F.lit(0.0)).alias(c) if c in CONDITIONS[:2] else F.col(c) for c in roads.columns])
    feats = engineer_features(roads, speed="avg_speed", temp="weather_temp_c", humidity="humidity_pct",
                              severity="accident_severity", km="congestion_km")
    return model.probability(feats).select("road_id", "avg_speed", "probability")


def classification_report(scored: DataFrame, label: str = LABEL, score: str = "score",
                          threshold: float = 0.5) -> DataFrame:
    """Hold-out quality as (metric, class, value) rows.

    Confusion counts come from one aggregate. ROC AUC is the rank statistic
    over distinct score values (ties count one half), computed from per-score
    class counts that are summed range by range.
    """
    y = F.col(label)
    pred = F.when(F.col(score) >= threshold, 1).otherwise(0)
    c = scored.agg(
        F.count_if((pred == 1) & (y == 1)).cast("double").alias("tp"),
        F.count_if((pred == 1) & (y == 0)).cast("double").alias("fp"),
        F.count_if((pred == 0) & (y == 0)).cast("double").alias("tn"),
        F.count_if((pred == 0) & (y == 1)).cast("double").alias("fn"))
    per_score = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(y == 1).cast("double").alias("pos"), F.count_if(y == 0).cast("double").alias("neg"))
    auc = sum_before(per_score, "s", "neg", "below") \
        .select((F.col("pos") * (F.col("below") + 0.5 * F.col("neg"))).alias("u"), "pos", "neg") \
        .agg(F.try_divide(F.sum("u"), F.sum("pos") * F.sum("neg")).alias("auc"))

    def div(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    f1 = div(2 * p1 * r1, p1 + r1)
    f0 = div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    rows = [
        ("precision", "0", p0), ("recall", "0", r0), ("f1", "0", f0), ("support", "0", s0),
        ("precision", "1", p1), ("recall", "1", r1), ("f1", "1", f1), ("support", "1", s1),
        ("precision", "macro avg", (p0 + p1) / 2), ("recall", "macro avg", (r0 + r1) / 2),
        ("f1", "macro avg", (f0 + f1) / 2),
        ("precision", "weighted avg", div(p0 * s0 + p1 * s1, n)),
        ("recall", "weighted avg", div(r0 * s0 + r1 * s1, n)),
        ("f1", "weighted avg", div(f0 * s0 + f1 * s1, n)),
        ("accuracy", "all", div(tp + tn, n)),
    ]
    metrics = c.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(k).alias("class"), v.cast("double").alias("value"))
        for m, k, v in rows])))
    auc_row = auc.select(F.lit("roc_auc").alias("metric"), F.lit("all").alias("class"),
                         F.col("auc").cast("double").alias("value"))
    return metrics.unionByName(auc_row)
