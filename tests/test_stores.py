"""The observation store across load runs, and reading landed JSON files."""

import json
import tempfile

from pyspark.sql import functions as F

from compare import _norm
from roadpulse.operators.observations import normalize_observations
from roadpulse.plans.common import table
from roadpulse.sources.stores import current_manifest, current_observations, load_observations

AS_OF = "2024-05-01T00:00:00Z"


def _rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def test_store_reload_keep_drop(spark, tiny):
    store = tempfile.mkdtemp(prefix="store-")
    landed = table(spark, tiny, "vehicle_obs")
    files = sorted(r[0] for r in landed.select("source_file").distinct().collect())
    assert len(files) >= 3
    first = landed.filter(F.col("source_file").isin(files[:-1]))
    plan1 = load_observations(spark, first, store, AS_OF)
    assert {r.action for r in plan1.collect()} == {"load"}
    # same files again: everything is kept and nothing is duplicated
    plan2 = load_observations(spark, first, store, AS_OF)
    assert {r.action for r in plan2.collect()} == {"keep"}
    cols = ["obs_id", "road_id", "avg_speed", "event_time"]
    assert _rows(current_observations(spark, store).select(*cols)) == \
        _rows(normalize_observations(first, AS_OF).select(*cols))
    # the first file changes, the last one arrives, the second one goes away
    changed = landed.withColumn("file_mtime", F.when(F.col("source_file") == files[0],
                                                     F.col("file_mtime") + F.expr("INTERVAL 1 HOUR"))
                                .otherwise(F.col("file_mtime")))
    third = changed.filter(F.col("source_file") != files[1])
    plan3 = {r.file_name: r.action for r in load_observations(spark, third, store, AS_OF).collect()}
    assert plan3[files[0]] == "load" and plan3[files[1]] == "drop" and plan3[files[-1]] == "load"
    assert all(plan3[f] == "keep" for f in files[2:-1])
    assert _rows(current_observations(spark, store).select(*cols)) == \
        _rows(normalize_observations(third, AS_OF).select(*cols))
    assert files[1] not in {r.file_name for r in current_manifest(spark, store).collect()}


def test_stored_snapshot_equals_single_pass(spark, odd):
    from roadpulse.operators.observations import latest_road_state
    from roadpulse.plans.common import ROAD_COLUMNS, observations
    obs = observations(spark, odd).select(*ROAD_COLUMNS)
    assert _rows(latest_road_state(obs, stored=True)) == _rows(latest_road_state(obs))


def test_files_recorded_elsewhere_are_loaded(spark, tiny, tmp_path):
    """A manifest of another store says nothing about what this one holds."""
    landed = spark.read.parquet(f"{tiny}/vehicle_obs.parquet")
    manifest = spark.read.parquet(f"{tiny}/load_manifest.parquet")
    store = str(tmp_path / "store")
    load_observations(spark, landed, store, AS_OF, manifest)
    assert current_observations(spark, store).count() == landed.count()


def test_counters_follow_files_that_come_and_go(spark, tiny):
    from roadpulse.operators.observations import category_counts, latest_road_state, road_counters
    from roadpulse.sources.stores import store_totals, stored_table
    store = tempfile.mkdtemp(prefix="store-")
    landed = table(spark, tiny, "vehicle_obs")
    files = sorted(r[0] for r in landed.select("source_file").distinct().collect())
    for wanted in (files[:20], files[5:30], files[5:30]):
        rows = landed.filter(F.col("source_file").isin(wanted))
        load_observations(spark, rows, store, AS_OF)
        obs = normalize_observations(rows, AS_OF)
        for name, whole in (("road_counters", road_counters(obs)), ("category_counts", category_counts(obs)),
                            ("roads", latest_road_state(obs))):
            kept = stored_table(spark, store, name)
            assert _rows(kept) == _rows(whole.select(*kept.columns))
        n = rows.count()
        assert [r.observations for r in store_totals(spark, store).collect() if r.table_name != "roads"] == [n] * 3
    import os
    assert len([d for d in os.listdir(f"{store}/manifest") if d.startswith("run=")]) == 2  # the third run wrote nothing
