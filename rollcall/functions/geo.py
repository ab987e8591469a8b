"""Coordinates and distances on a spherical Earth. A point is a struct of ``lat`` and ``lon`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

_COORDINATE_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?\z"
_Z_ORDER_STEPS = 2**31 - 1


def parse_point(lat_col: str, lon_col: str) -> Column:
    """Parse latitude and longitude string columns into a point.

    Returns null unless both are plain numbers in range. The feed uses (0, 0) for a missing location, so that is also null.
    """
    lat = col(lat_col).try_cast("double")
    lon = col(lon_col).try_cast("double")
    is_numeric = col(lat_col).rlike(_COORDINATE_PATTERN) & col(lon_col).rlike(
        _COORDINATE_PATTERN
    )
    is_valid_location = (
        (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))
    )
    return when(
        is_numeric & is_valid_location, struct(lat.alias("lat"), lon.alias("lon"))
    )


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle (haversine) distance, or null if either point is null."""
    lat_term = F.pow(sin(radians(b["lat"] - a["lat"]) / 2), 2)
    lon_term = F.pow(sin(radians(b["lon"] - a["lon"]) / 2), 2)
    haversine = lat_term + cos(radians(a["lat"])) * cos(radians(b["lat"])) * lon_term
    central_angle = 2 * asin(sqrt(least(haversine, lit(1.0))))
    return when(a.isNotNull() & b.isNotNull(), EARTH_RADIUS_KM * central_angle)


def to_cartesian(point: Column) -> dict[str, Column]:
    """Return Earth-centered coordinates in km, so grids need no special handling of the date line or poles."""
    lat = radians(point["lat"])
    lon = radians(point["lon"])
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return {
        axis: EARTH_RADIUS_KM * component for axis, component in zip(AXES, unit_vector)
    }


def z_order(point: Column) -> Column:
    """Return the Z-order index at centimeter resolution. Points with close indexes tend to be geographically close."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return conv(F.bin(floor(fraction * _Z_ORDER_STEPS)), 4, 10).cast("bigint")

    return 2 * spread_bits((point["lat"] + 90) / 360) + spread_bits(
        (point["lon"] + 180) / 360
    )
