"""Removal of telemetry records that were delivered again."""

from pyspark.sql import functions as F

from roadpulse.operators.duplicates import first_copies


def test_only_ids_of_repeated_records_go_back_to_the_rows(spark):
    # Made-up readings: every seventh record comes three times.
    records = spark.range(70).select(F.explode(F.expr("sequence(0, if(id % 7 = 0, 2, 0))")).alias("again"), "id")
    raw = records.select((F.col("id") + 1000 * F.col("again")).alias("obs_id"), F.lit("a.json").alias("source_file"),
                         F.struct(F.col("id").alias("street")).alias("road"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all ids were too many to send
    try:
        kept = first_copies(raw)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "Exchange hashpartitioning(obs_id" not in plan
        assert sorted((r.obs_id, r.copies, r.road.street) for r in kept.collect()) == [
            (i, 3 if i % 7 == 0 else 1, i) for i in range(70)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
