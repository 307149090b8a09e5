"""Ingest-time cleaning of measures and distance on the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decimal places each measure is quantised to on ingest.
QUANTIZE_DIGITS = {"speed_kph": 1, "engine_temp": 1, "fuel_pct": 2,
                   "latitude": 6, "longitude": 6}

# Physical bounds the simulator keeps readings in: (lowest, highest), None = open.
CLAMP_BOUNDS = {"speed_kph": (0.0, 120.0), "fuel_pct": (0.0, None),
                "engine_temp": (70.0, 120.0)}

EARTH_RADIUS_KM = 6371.0


def quantize(df: DataFrame, digits: dict[str, int] | None = None) -> DataFrame:
    """Round each listed measure to its decimal places; NULL stays NULL.

    ``round`` works on the shortest decimal form of the double, so rounding
    an already quantised value returns it unchanged.
    """
    digits = QUANTIZE_DIGITS if digits is None else digits
    return df.select(*[
        F.round(F.col(c), digits[c]).alias(c) if c in digits else F.col(c)
        for c in df.columns
    ])


def clamp_column(col: Column, low: float | None, high: float | None) -> Column:
    """Hold a value inside [low, high]; NULL stays NULL and never becomes a bound
    (``least``/``greatest`` skip NULLs, hence the guard)."""
    out = col
    if high is not None:
        out = F.least(F.lit(high), out)
    if low is not None:
        out = F.greatest(F.lit(low), out)
    return F.when(col.isNotNull(), out)


def clamp(df: DataFrame, bounds: dict[str, tuple] | None = None) -> DataFrame:
    """Clamp each listed measure to its bounds, other columns unchanged."""
    bounds = CLAMP_BOUNDS if bounds is None else bounds
    return df.select(*[
        clamp_column(F.col(c), *bounds[c]).alias(c) if c in bounds else F.col(c)
        for c in df.columns
    ])


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two positions given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
