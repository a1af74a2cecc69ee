"""Column functions: rounding, coercion, time parsing, text folding and scores."""

from .alerts import (infer_alert_type, infer_from_folded, normalize_alert, normalize_alert_array,
                     with_folded_description)
from .numeric import (clamp, finite, is_blank_text, is_missing_number, nan_to_null, or_number,
                      or_text, round_half_up, to_number)
from .scoring import (control_decision, fahrenheit_to_celsius, flow_status, haversine_km,
                      miles_to_km, offline_risk_score, risk_score, speed_level, speed_status,
                      weather_severity, weather_weight)
from .text import fold_lower, folded_location_key, folded_name_key, strip_marks, title_case
from .timeparse import (hour_as_written, hour_in_zone, is_iso_datetime, iso_utc_text,
                        parse_iso_timestamp)

__all__ = [
    "clamp", "control_decision", "fahrenheit_to_celsius", "finite", "flow_status", "fold_lower",
    "folded_location_key", "folded_name_key", "haversine_km", "hour_as_written", "hour_in_zone",
    "infer_alert_type", "infer_from_folded", "is_blank_text", "is_iso_datetime", "is_missing_number",
    "iso_utc_text",
    "miles_to_km", "nan_to_null", "normalize_alert", "normalize_alert_array", "offline_risk_score",
    "or_number", "or_text", "parse_iso_timestamp", "risk_score", "round_half_up", "speed_level",
    "speed_status", "strip_marks", "title_case", "to_number", "weather_severity", "weather_weight",
    "with_folded_description",
]
