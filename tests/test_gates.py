"""Publishing, the consistency gate and the written layers."""

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.offline import ConsistencyError
from roadpulse.plans import offline
from roadpulse.sources.stores import write_medallion


def test_consistency_gate(spark, odd):
    flags = offline.check_consistency(spark, odd)
    flagged, rows = flags.where("flagged").count(), flags.count()
    assert flagged
    with pytest.raises(ConsistencyError, match=str(flagged)):
        offline.check_consistency(spark, odd, strict=True)
    passed = offline.check_consistency(spark, odd, strict=False)
    assert passed.count() == rows - flagged and not passed.where("flagged").count()


def test_layers_are_written(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/vehicle_obs.parquet")
    write_medallion(raw, f"{tmp_path}/layers", "2024-05-01T00:00:00Z")
    read = {name: spark.read.parquet(f"{tmp_path}/layers/{name}") for name in
            ("bronze", "silver", "gold/kpi", "gold/district", "gold/vehicle_type", "gold/hourly", "gold/speed_distribution")}
    assert read["bronze"].count() == read["silver"].count() == raw.count()
    assert read["gold/kpi"].count() == 1
    for name in ("gold/district", "gold/vehicle_type", "gold/hourly", "gold/speed_distribution"):
        assert read[name].agg(F.sum("observations")).first()[0] == raw.count()
