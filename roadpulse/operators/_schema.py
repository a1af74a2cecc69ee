"""Access to optional and nested fields of loosely shaped inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def field_type(df: DataFrame, path: str):
    """The data type at a dotted path, or None when the path does not exist."""
    dtype = df.schema
    for part in path.split("."):
        if not isinstance(dtype, StructType) or part not in dtype.fieldNames():
            return None
        dtype = dtype[part].dataType
    return dtype


def maybe(df: DataFrame, path: str, cast: str | None = None) -> Column:
    """The column at `path`, or a typed null when the input lacks it."""
    if field_type(df, path) is None:
        return F.lit(None).cast(cast or "string")
    c = F.col(path)
    return c.cast(cast) if cast else c


def maybe_number(df: DataFrame, path: str) -> Column:
    """A double at `path`; numeric text is parsed, anything else is null."""
    dtype = field_type(df, path)
    if dtype is None:
        return F.lit(None).cast("double")
    if isinstance(dtype, StringType):
        return F.trim(F.col(path)).try_cast("double")
    return F.col(path).cast("double")


def weather_text(df: DataFrame) -> Column:
    """The weather condition text: the struct's `condition`, or the value
    itself when a feed wrote the weather as a plain string."""
    dtype = field_type(df, "weather_condition")
    if dtype is None:
        return F.lit(None).cast("string")
    if isinstance(dtype, StringType):
        return F.col("weather_condition")
    return maybe(df, "weather_condition.condition", "string")
