"""Traffic scores and classes as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import clamp, round_half_up

# Speed thresholds (km/h) that split congested / slow / normal traffic.
CONGESTED_BELOW = 20.0
SLOW_BELOW = 40.0
# Vehicles per window above which a slow window counts as congested.
CONGESTED_VEHICLES_ABOVE = 50.0
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def speed_status(speed) -> Column:
    """congested below 20 km/h, slow below 40, else normal."""
    s = _col(speed)
    return (F.when(s < CONGESTED_BELOW, F.lit("congested"))
            .when(s < SLOW_BELOW, F.lit("slow")).otherwise(F.lit("normal")))


def speed_level(speed) -> Column:
    """High below 20 km/h, Moderate below 40, else Low."""
    s = _col(speed)
    return (F.when(s < CONGESTED_BELOW, F.lit("High"))
            .when(s < SLOW_BELOW, F.lit("Moderate")).otherwise(F.lit("Low")))


def flow_status(avg_speed, avg_vehicles) -> Column:
    """Window status: congested needs both low speed and heavy volume."""
    s, v = _col(avg_speed), _col(avg_vehicles)
    return (F.when((s < CONGESTED_BELOW) & (v > CONGESTED_VEHICLES_ABOVE), F.lit("congested"))
            .when(s < SLOW_BELOW, F.lit("slow")).otherwise(F.lit("normal")))


def weather_weight(condition, humidity, words=("rain", "storm")) -> Column:
    """20 for wet weather named in the text, plus 10 for humidity above 85."""
    text = F.lower(F.coalesce(_col(condition), F.lit("")))
    wet = F.lit(False)
    for w in words:
        wet = wet | text.contains(w)
    return (F.when(wet, F.lit(20.0)).otherwise(F.lit(0.0))
            + F.when(_col(humidity) > 85, F.lit(10.0)).otherwise(F.lit(0.0)))


def _risk_raw(speed, condition, humidity, severity, km, words) -> Column:
    return (F.lit(0.6) * F.greatest(F.lit(0.0), F.lit(50.0) - _col(speed))
            + F.lit(0.2) * weather_weight(condition, humidity, words)
            + F.lit(0.2) * (F.lit(12.0) * _col(severity) + F.lit(3.0) * _col(km)))


def risk_score(speed, condition, humidity, severity, km) -> Column:
    """Live risk: r2(min(100, ...)) with rain or storm as wet weather."""
    return round_half_up(F.least(F.lit(100.0), _risk_raw(speed, condition, humidity, severity, km,
                                                         ("rain", "storm"))), 2)


def offline_risk_score(speed, condition, humidity, severity, km) -> Column:
    """Training-table risk: clamped to [0, 100]; thunder also counts as wet."""
    return round_half_up(clamp(_risk_raw(speed, condition, humidity, severity, km,
                                         ("rain", "storm", "thunder")), 0.0, 100.0), 2)


def control_decision(status, severity) -> Column:
    return (F.when(_col(status) == "congested", F.lit("increase_green_light"))
            .when(_col(severity) >= 2, F.lit("reroute")).otherwise(F.lit("monitor")))


def weather_severity(condition) -> Column:
    """Storm or thunder 1.0, rain or drizzle 0.65, cloud 0.25, else 0."""
    t = F.lower(F.coalesce(_col(condition), F.lit("")))
    return (F.when(t.contains("storm") | t.contains("thunder"), F.lit(1.0))
            .when(t.contains("rain") | t.contains("drizzle"), F.lit(0.65))
            .when(t.contains("cloud"), F.lit(0.25)).otherwise(F.lit(0.0)))


def fahrenheit_to_celsius(c) -> Column:
    return (_col(c) - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def miles_to_km(c) -> Column:
    return _col(c) * F.lit(1.60934)


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in km (atan2 form, radius 6371 km)."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lng2) - _col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
