"""ISO 8601 time parsing that is strict about shape and lenient about offsets.

Feeds mix `2024-03-01T08:15:00`, `...Z`, `...+07:00`, a space for the `T`
and fractional seconds, next to junk such as `2024` or `31/03/2024 08:15`.
Spark's cast accepts a bare `2024`, so a regular expression checks the shape
first and `try_cast` does the calendar checks (month 13 or hour 99 give null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, 'T' or a space, HH:MM, optional :SS and fraction, optional Z or +-HH:MM
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_datetime(c) -> Column:
    return _col(c).rlike(ISO_DATETIME)


def parse_iso_timestamp(c, source_zone: str = "UTC") -> Column:
    """Parse ISO text to a TIMESTAMP (a UTC instant); null when it does not parse.

    Text without an offset is read in `source_zone` (an IANA zone id or UTC).
    The zone is written into the text before the cast, so the result does not
    depend on the session time zone.
    """
    s = _col(c)
    if _is_utc(source_zone) and _session_is_utc():
        # text without an offset already means the session zone: a plain cast
        return F.when(is_iso_datetime(s), s.try_cast("timestamp"))
    # HH:MM without seconds gets ":00", so that a zone can follow it
    full = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$", "$1:00$2")
    zoned = F.when(full.rlike(_HAS_OFFSET), full).otherwise(F.concat(full, F.lit(" " + source_zone)))
    return F.when(is_iso_datetime(s), zoned.try_cast("timestamp"))


_UTC_NAMES = {"UTC", "Z", "ETC/UTC", "GMT", "+00:00", "UTC+0", "ETC/GMT"}


def _is_utc(zone: str) -> bool:
    return zone.upper() in _UTC_NAMES


def _session_is_utc() -> bool:
    """True when the active session reads zone-less text as UTC."""
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    return spark is not None and _is_utc(spark.conf.get("spark.sql.session.timeZone"))


def hour_as_written(c) -> Column:
    """The hour written in ISO text, ignoring any offset; null when not ISO."""
    s = _col(c)
    return F.when(is_iso_datetime(s) & s.try_cast("timestamp_ntz").isNotNull(),
                  F.substring(s, 12, 2).cast("int"))


def hour_in_zone(ts, zone: str = "UTC") -> Column:
    """Hour of day of an instant, seen in `zone` (the session zone must be UTC)."""
    return F.hour(F.from_utc_timestamp(_col(ts), zone))


def iso_utc_text(ts) -> Column:
    """Format an instant as ISO text in UTC with a trailing Z (session zone UTC);
    microseconds appear, six digits, only when they are not zero."""
    t = _col(ts)
    whole = F.unix_micros(t) % 1_000_000 == 0
    return F.when(whole, F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss'Z'")) \
        .otherwise(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
