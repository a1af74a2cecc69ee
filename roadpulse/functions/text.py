"""Text folding for Vietnamese street and district names.

PySpark has no Unicode normalization function, so accent folding is a
`translate` from every precomposed Latin letter to its NFKD base letter. The
table is built from `unicodedata` when this module is imported (a rule, not a
hand-written list); combining marks that arrive already decomposed are removed
by a regular expression. `đ` has no decomposition and therefore stays `đ`.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 Supplement, Latin Extended-A/B and Latin Extended Additional hold every
# precomposed letter that Vietnamese (and most Latin scripts) use.
_LATIN_RANGES = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))


def _fold_table() -> tuple[str, str]:
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            base = "".join(c for c in unicodedata.normalize("NFKD", ch)
                           if not unicodedata.combining(c))
            if base != ch and len(base) == 1:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_marks(c) -> Column:
    """Decompose and drop combining marks (NFKD without the marks)."""
    return F.regexp_replace(F.translate(_col(c), FOLD_FROM, FOLD_TO), r"\p{M}", "")


def fold_lower(c) -> Column:
    """Trim, lower-case and strip diacritics."""
    return strip_marks(F.lower(F.trim(_col(c))))


def collapse_spaces(c) -> Column:
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def folded_name_key(c) -> Column:
    """One part of a folded location key.

    Trim, lower, strip marks, delete the substring `duong` and then `quan`,
    collapse runs of spaces. The deletions are substring deletions on purpose,
    so `Quang Trung` folds to `g trung`, exactly as stored keys were built.
    """
    folded = fold_lower(F.coalesce(_col(c), F.lit("")))
    folded = F.replace(folded, F.lit("duong"), F.lit(""))
    folded = F.replace(folded, F.lit("quan"), F.lit(""))
    return collapse_spaces(folded)


def folded_location_key(district, road) -> Column:
    """`district_key:road_key`, the join key shared by telemetry and accidents."""
    return F.concat(folded_name_key(district), F.lit(":"), folded_name_key(road))


def title_case(c) -> Column:
    """Python's `str.title()`: upper-case a letter after any non-letter, lower the rest."""
    chars = F.split(F.lower(_col(c)), "")
    # each character beside the one before it ('' before the first)
    pairs = F.arrays_zip(chars.alias("ch"), F.concat(F.array(F.lit("")), chars).alias("prev"))
    titled = F.transform(
        pairs,
        lambda p: F.when(~p["prev"].rlike(r"^\p{L}$"), F.upper(p["ch"])).otherwise(p["ch"]),
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(titled, ""))
