"""Stored tables: the observation store with its file manifest, the medallion
layers and the saved training table.

Both stores keep versions. A run writes below new folders only, and is published
by what it writes last: the manifest of the observation store, the version of the
training table. Readers take the newest that is complete, so they never see half a
run, and a run that fails leaves everything as it was. Nothing is rewritten or
deleted.

The observation store holds, for each run, the observations of the files that it
loaded (`obs/run=<run>/landed=<file>`) and their summaries by file. The manifest
names the run that holds each current file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import medallion as md
from ..operators.history import file_listing, refresh_plan
from ..operators.observations import normalize_observations
from ..operators.offline import derive_targets
from ..operators.summaries import SUMMARIES
from ..session import materialize


def complete_versions(spark: SparkSession, folder: str, last: str = "") -> list[str]:
    """Names of the finished versions below `folder`, oldest first. `last` is the part that is written last."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/{last}_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString().rsplit("/", 2 + last.count("/"))[1].split("=", 1)[1] for status in found or [])


def next_version(versions: list[str]) -> str:
    """A new name that sorts after all others."""
    return f"v{int(versions[-1][1:9]) + 1 if versions else 0:08d}-{uuid.uuid4().hex[:8]}"


def current_manifest(spark: SparkSession, store: str) -> DataFrame | None:
    """One row for each file that the store holds, or None before the first run."""
    runs = complete_versions(spark, f"{store}/manifest")
    return spark.read.parquet(f"{store}/manifest/run={runs[-1]}") if runs else None


MANIFEST = "file_name string, mtime timestamp, record_count bigint, completed boolean, error string, holder string"


def load_observations(spark: SparkSession, landed: DataFrame, store: str, as_of,
                      previous_manifest: DataFrame | None = None) -> DataFrame:
    """Bring the store up to date with the landed files, and return what was done with each.

    New, changed and failed files are loaded, vanished ones dropped, all others
    kept as they are. Only loaded files are read; snapshot and counters follow from
    the summaries of all current files. If nothing changed, nothing is written.
    `previous_manifest` is the record of another store, used until this one has its
    own; a file whose rows this store lacks is loaded, whatever it says.
    """
    manifest = current_manifest(spark, store)
    if manifest is None:
        manifest = (previous_manifest.withColumn("holder", F.lit(None).cast("string")) if previous_manifest is not None
                    else spark.createDataFrame([], MANIFEST))
    held = manifest.select("file_name", "holder", F.col("record_count").alias("held"))
    lacking = F.col("holder").isNull() | ~F.col("held").eqNullSafe(F.col("record_count"))
    plan = materialize(
        refresh_plan(file_listing(landed), manifest.drop("holder")).join(held, "file_name", "left")
        .withColumn("action", F.when((F.col("action") == "keep") & lacking, "load").otherwise(F.col("action"))), "load-plan")
    outcome = plan.drop("holder", "held")
    actions = {r.action for r in plan.select("action").distinct().collect()}
    if actions <= {"keep"} and complete_versions(spark, f"{store}/manifest"):
        return outcome
    run = next_version(complete_versions(spark, f"{store}/manifest"))
    if "load" in actions:
        files = plan.where("action = 'load'").select(F.col("file_name").alias("source_file"))
        fresh = normalize_observations(landed.join(files, "source_file", "left_semi"), as_of)
        # `landed` is never read as a number, unlike a file's name
        (fresh.withColumn("landed", F.concat(F.lit("file "), "source_file"))
         .write.partitionBy("landed").parquet(f"{store}/obs/run={run}"))
        loaded = spark.read.parquet(f"{store}/obs/run={run}")
        for name, (of_files, _) in SUMMARIES.items():
            of_files(loaded).write.parquet(f"{store}/{name}_by_file/run={run}")
    current = materialize(plan.where("action != 'drop'").select(
        "file_name", "mtime", "record_count", "completed", "error",
        F.when(F.col("action") == "load", run).otherwise(F.col("holder")).alias("holder")), "manifest")
    for name, (_, merged) in SUMMARIES.items():
        merged(_of_files(spark, f"{store}/{name}_by_file", current)).write.parquet(f"{store}/{name}/run={run}")
    current.write.parquet(f"{store}/manifest/run={run}")
    return outcome


def _of_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Rows of the files in `manifest`, read from the run that holds each."""
    held = manifest.select(F.col("file_name").alias("source_file"), F.col("holder").alias("run"))
    return spark.read.parquet(folder).join(held, ["source_file", "run"], "left_semi").drop("run", "landed")


def current_observations(spark: SparkSession, store: str) -> DataFrame:
    """The observations of every file in the latest manifest."""
    return _of_files(spark, f"{store}/obs", current_manifest(spark, store))


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The published `roads`, `road_counters` or `category_counts`."""
    return spark.read.parquet(f"{store}/{name}/run={complete_versions(spark, f'{store}/manifest')[-1]}")


def store_totals(spark: SparkSession, store: str) -> DataFrame:
    """Rows of each stored table, and the observations that they account for."""
    counters, manifest = stored_table(spark, store, "road_counters"), current_manifest(spark, store)
    rows = F.count(F.lit(1)).alias("row_count")
    def line(name, table, observations):
        return table.agg(rows, observations.cast("bigint").alias("observations")).select(
            F.lit(name).alias("table_name"), "row_count", "observations")
    return (line("observations", current_observations(spark, store), F.count(F.lit(1)))
            .unionByName(line("roads", stored_table(spark, store, "roads"), F.max(F.lit(None))))
            .unionByName(line("road_counters", counters, F.coalesce(F.sum("observations"), F.lit(0))))
            .unionByName(line("manifest", manifest, F.coalesce(F.sum("record_count"), F.lit(0)))))


def write_medallion(raw: DataFrame, out: str, as_of) -> None:
    """Write bronze, silver and the gold tables below the new folder `out`, each from the one before."""
    bronze = md.bronze(raw, as_of)
    bronze.write.parquet(f"{out}/bronze")
    md.silver(raw.sparkSession.read.parquet(f"{out}/bronze")).write \
        .partitionBy("event_date").parquet(f"{out}/silver")
    silver = raw.sparkSession.read.parquet(f"{out}/silver")
    md.gold_kpi(silver, as_of).write.parquet(f"{out}/gold/kpi")
    md.gold_district(silver).write.parquet(f"{out}/gold/district")
    md.gold_vehicle_type(silver).write.parquet(f"{out}/gold/vehicle_type")
    md.gold_hourly(silver).write.parquet(f"{out}/gold/hourly")
    md.gold_speed_distribution(silver).write.parquet(f"{out}/gold/speed_distribution")


# Columns that make a saved training table complete, and all that are derived with them.
TARGET_COLUMNS = ("congestion_level", "delay_minutes", "travel_minutes", "eta_minutes")
DERIVED_COLUMNS = (*TARGET_COLUMNS, "weather_used", "temp_used", "humidity_used", "congestion_flag", "status", "risk_score")


def refresh_training_table(spark: SparkSession, build: Callable[[], DataFrame], folder: str, force: bool = False) -> DataFrame:
    """The saved training table below `folder`, made ready for use.

    It is built where none is saved, or with `force`. A complete one is reused as it
    is. One that lacks target columns gets them from its own rows, and is saved as
    the next version.
    """
    versions = complete_versions(spark, folder)
    saved = spark.read.parquet(f"{folder}/version={versions[-1]}") if versions else None
    if saved is None or force:
        table = build()
    elif set(TARGET_COLUMNS) <= set(saved.columns):
        return saved
    else:
        table = derive_targets(saved.drop(*DERIVED_COLUMNS))
    path = f"{folder}/version={next_version(versions)}"
    table.write.parquet(path)
    return spark.read.parquet(path)
