"""Salvaging records from damaged inbox files."""

import json

from roadpulse.sources.recovery import (recover_files, recovered_records, recovery_errors,
                                        top_level_objects)

# made-up telemetry records for the test
A = {"vehicle_id": "VH0000001", "timestamp": "2024-03-01T00:00:00", "speed_kmph": 12.5,
     "road": {"street": "Lê Lợi", "district": "Quận 1"}, "weather_condition": {"condition": "Rain"}}
B = {"vehicle_id": "VH0000002", "timestamp": "2024-03-01T00:01:00", "speed_kmph": "31",
     "road": {"street": "Quận {2}", "district": "Quận 2"}, "weather_condition": "Cloudy",
     "alerts": [{"type": "x", "description": "brace } inside \" text"}]}
C = {"vehicle_id": "VH0000003", "timestamp": "2024-03-01T00:02:00", "speed_kmph": "fast"}


def test_scanner_layouts():
    objs = [json.dumps(o) for o in (A, B, C)]
    layouts = {
        "array": "[" + ",".join(objs) + "]",
        "lines": "\n".join(objs),
        "lost_bracket": ",\n".join(objs) + "]",
    }
    for name, text in layouts.items():
        found, error = top_level_objects(text)
        assert error is None, name
        assert [json.loads(o) for o in found] == [A, B, C], name
    found, error = top_level_objects(objs[0][:-5])
    assert found == [] and error


def test_recover_job(spark):
    objs = [json.dumps(o, ensure_ascii=False) for o in (A, B, C)]
    files = spark.createDataFrame([
        ("array.json", "[" + ",".join(objs) + "]"),
        ("lines.json", "\n".join(objs)),
        ("one.json", objs[1]),
        ("lost.json", ",".join(objs)),
        ("cut.json", "[" + objs[0] + "," + objs[1][:20]),
        ("empty.json", "   \n"),
    ], "file_name string, content string")
    rec = recover_files(files).cache()
    rows = {(r.file_name, r.position): r for r in recovered_records(rec).collect()}
    assert len(rows) == 3 + 3 + 1 + 3
    assert rows[("array.json", 1)].speed_kmph == 31.0
    assert rows[("array.json", 2)].speed_kmph is None
    assert rows[("array.json", 1)].weather_condition == "Cloudy"
    assert rows[("array.json", 0)].weather_condition == "Rain"
    assert rows[("lost.json", 1)].street == "Quận {2}"
    assert rows[("one.json", 0)].vehicle_id == "VH0000002"
    errors = [r.file_name for r in recovery_errors(rec).collect()]
    assert errors == ["cut.json"]
