"""Salvaging telemetry records from inbox files in any JSON layout.

Files arrive as a JSON array, JSON lines, one object, or objects separated by
commas that lost their opening `[`. Each file is one task (`mapInArrow` over
the file rows): a small scanner walks the text once, tracking string and
escape state so that braces inside strings do not count, and hands every
top-level object to `json.loads`. A file whose last object never closes
yields no records and one error row.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RECOVERED_SCHEMA = ("kind string, file_name string, position int, vehicle_id string, timestamp string, "
                    "speed_kmph double, street string, district string, weather_condition string, "
                    "record string, error string")
ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}
RECOVERED = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in RECOVERED_SCHEMA.split(", "))])


def top_level_objects(text: str) -> tuple[list[str], str | None]:
    """Every top-level `{...}` in `text`, and an error if one never closes."""
    objects, depth, start, in_string, escaped = [], 0, -1, False, False
    for i, ch in enumerate(text):
        if in_string:
            if escaped:
                escaped = False
            elif ch == "\\":
                escaped = True
            elif ch == '"':
                in_string = False
            continue
        if ch == '"':
            if depth > 0:
                in_string = True
        elif ch == "{":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "}" and depth > 0:
            depth -= 1
            if depth == 0:
                objects.append(text[start:i + 1])
    if depth > 0 or in_string:
        return [], "unterminated object"
    return objects, None


def _number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        try:
            return float(value.strip())
        except ValueError:
            return None
    return None


def _text(value):
    return None if value is None else (value if isinstance(value, str) else json.dumps(value))


def _record_row(file_name: str, position: int, obj: dict, raw: str) -> dict:
    road = obj.get("road") if isinstance(obj.get("road"), dict) else {}
    weather = obj.get("weather_condition")
    condition = weather.get("condition") if isinstance(weather, dict) else weather
    return {"kind": "record", "file_name": file_name, "position": position,
            "vehicle_id": _text(obj.get("vehicle_id")), "timestamp": _text(obj.get("timestamp")),
            "speed_kmph": _number(obj.get("speed_kmph")), "street": _text(road.get("street")),
            "district": _text(road.get("district")), "weather_condition": _text(condition),
            "record": raw, "error": None}


def _recover_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for file_name, content in zip(batch["file_name"].to_pylist(), batch["content"].to_pylist()):
            text = content or ""
            if not text.strip():
                continue
            objects, error = top_level_objects(text)
            parsed = []
            for raw in objects:
                try:
                    obj = json.loads(raw)
                except json.JSONDecodeError as exc:
                    error = f"invalid object: {exc.msg}"
                    break
                parsed.append((raw, obj))
            if error:
                rows.append({"kind": "error", "file_name": file_name, "error": error})
                continue
            for position, (raw, obj) in enumerate(parsed):
                rows.append(_record_row(file_name, position, obj, raw))
        yield pa.RecordBatch.from_pylist(rows, schema=RECOVERED)


def recover_files(files: DataFrame) -> DataFrame:
    """(file_name, content) rows -> recovered records and per-file error rows.

    Files are dealt to the tasks by name; a task reads them one after the other.
    """
    # ship this module's helpers with the task instead of requiring the package on executors
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    n = max(1, files.sparkSession.sparkContext.defaultParallelism)
    spread = files.select("file_name", "content").repartition(n, "file_name")
    return spread.mapInArrow(_recover_partition, RECOVERED_SCHEMA)


def write_recovered(recovered: DataFrame, schema: StructType, folder: str) -> None:
    """Write all records in the raw nested shape (`records`) and one row for each unreadable
    file (`errors`) below the new `folder`. `recovered` is read twice: pass a stored table."""
    records_in_raw_shape(recovered, schema).write.parquet(f"{folder}/records")
    recovery_errors(recovered).write.parquet(f"{folder}/errors")


def recovered_records(recovered: DataFrame) -> DataFrame:
    return recovered.filter(F.col("kind") == "record").select(
        "file_name", "position", "vehicle_id", "timestamp", "speed_kmph", "street", "district",
        "weather_condition")


def recovery_errors(recovered: DataFrame) -> DataFrame:
    return recovered.filter(F.col("kind") == "error").select("file_name", "error")


def records_in_raw_shape(recovered: DataFrame, schema: StructType) -> DataFrame:
    """Recovered objects parsed into the raw nested telemetry shape."""
    return recovered.filter(F.col("kind") == "record").select(
        "file_name", "position", F.from_json("record", schema).alias("r")).select("file_name", "position", "r.*")
