"""Alert re-typing, so that alert types from different devices compare equal."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import fold_lower, title_case

# Description fragments (lower case, diacritics dropped) that name an alert type.
FUEL_WORDS = ("fuel", "nhien lieu", "xang")
SPEED_WORDS = ("speed", "vuot toc do")
# Raw type spellings (trimmed, lower case) that name an alert type.
SPEEDING_TYPES = ("speeding", "overspeed")
LOW_FUEL_TYPES = ("lowfuel", "low_fuel", "fuel")


def _contains_any(text: Column, words) -> Column:
    """One regular-expression scan for any of the literal words."""
    return F.coalesce(text.rlike("|".join(re.escape(w) for w in words)), F.lit(False))


def infer_alert_type(alert_type: Column, description: Column) -> Column:
    """Alert type inferred from its description first, then from its raw type."""
    return infer_from_folded(alert_type, fold_lower(description))


def infer_from_folded(alert_type: Column, folded_description: Column) -> Column:
    """As `infer_alert_type`, given the description already folded."""
    desc = folded_description
    kind = F.lower(F.trim(alert_type))
    return (
        F.when(_contains_any(desc, FUEL_WORDS), F.lit("LowFuel"))
        .when(_contains_any(desc, SPEED_WORDS), F.lit("Speeding"))
        .when(kind.isin(*SPEEDING_TYPES), F.lit("Speeding"))
        .when(kind.isin(*LOW_FUEL_TYPES), F.lit("LowFuel"))
        .when(F.coalesce(kind, F.lit("")) != "", title_case(F.trim(alert_type)))
        .otherwise(F.lit("Unknown"))
    )


def normalize_alert(a: Column) -> Column:
    """One alert struct re-typed and trimmed; severity defaults to `Unknown`.

    `a` may carry the folded description as field `folded`."""
    severity = F.trim(a["severity"])
    return F.struct(
        infer_from_folded(a["type"], a["folded"]).alias("alert_type"),
        F.trim(a["description"]).alias("description"),
        F.when(F.coalesce(severity, F.lit("")) == "", F.lit("Unknown")).otherwise(severity).alias("severity"),
    )


def with_folded_description(a: Column) -> Column:
    """The alert with its description folded once (for the keyword scans)."""
    return F.struct(a["type"].alias("type"), a["description"].alias("description"),
                    a["severity"].alias("severity"), fold_lower(a["description"]).alias("folded"))


def normalize_alert_array(alerts: Column) -> Column:
    """Every alert of an array re-typed; a null array gives an empty one.

    The first transform folds each description once; the second reads it."""
    folded = F.transform(F.coalesce(alerts, F.array().cast(alerts_type_ddl())), with_folded_description)
    return F.transform(folded, normalize_alert)


def alerts_type_ddl() -> str:
    return "array<struct<type:string,description:string,severity:string,timestamp:string>>"
