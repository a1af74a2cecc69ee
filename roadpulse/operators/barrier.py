"""A projection boundary for expensive per-row expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-element generator.

    Catalyst collapses consecutive projections and inlines an expression into
    every place that uses its result, so a costly expression (a JSON decode, a
    regular-expression time parse) that feeds several later columns would be
    evaluated once per use. A generator is a projection boundary: everything
    above it runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
