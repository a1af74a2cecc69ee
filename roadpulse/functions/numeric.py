"""Numeric column helpers shared by every operator.

All helpers return `Column` expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int) -> Column:
    """Round half up as floor(x * 10^n + 0.5) / 10^n, computed in doubles.

    Spark's `round` (half up on decimals) and `bround` (half even) disagree with
    the published figures on values ending in a half; this form is the one the
    reports are defined with, and it gives the same bits in every engine.
    """
    scale = float(10 ** digits)
    x = _col(c).cast("double")
    return (F.floor(x * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale))


def clamp(c, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Clamp into [lo, hi]; null stays null (unlike `least`/`greatest` alone)."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(
        F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def is_missing_number(c) -> Column:
    """True where a number counts as absent: null, NaN or zero."""
    x = _col(c)
    return x.isNull() | F.isnan(x) | (x == 0)


def or_number(*cols, default=0) -> Column:
    """Python's `a or b or default` over numbers: null, NaN and 0 fall through."""
    out = F.lit(default)
    for c in reversed(cols):
        x = _col(c)
        out = F.when(is_missing_number(x), out).otherwise(x)
    return out


def is_blank_text(c) -> Column:
    x = _col(c)
    return x.isNull() | (x == F.lit(""))


def or_text(*cols, default="") -> Column:
    """Python's `a or b or default` over text: null and '' fall through."""
    out = F.lit(default) if default is not None else F.lit(None).cast("string")
    for c in reversed(cols):
        x = _col(c)
        out = F.when(is_blank_text(x), out).otherwise(x)
    return out


def nan_to_null(c) -> Column:
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def finite(c) -> Column:
    """True when the value is a real number (not null, NaN or infinite)."""
    x = _col(c).cast("double")
    return (x.isNotNull() & ~F.isnan(x)
            & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))))


def to_number(c) -> Column:
    """Lenient number parse: numbers pass, numeric text is cast, else null."""
    return F.trim(_col(c).cast("string")).try_cast("double")
