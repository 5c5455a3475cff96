"""Points, great-circle distance and the bounding box behind every radius filter.

A stored ``location`` is the text ``"lat,lon"``. It counts as a point only when it is
exactly two numbers (optional sign, digits, optional fraction and exponent, no spaces)
with latitude in [-90, 90] and longitude in [-180, 180]. Distances are haversine
great-circle distances on a sphere of radius ``EARTH_RADIUS_KM``; a radius filter is
inclusive and a row without a point never matches.

Radius filters first test a latitude/longitude box, a few plain comparisons that Spark
can push into a Parquet scan when the coordinates are stored as columns, and only then
evaluate the exact distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (IUGG) in kilometres.
EARTH_RADIUS_KM = 6371.0088

_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
POINT_PATTERN = rf"\A{_NUMBER},{_NUMBER}\z"

# Padding of the box in degrees, so rounding never drops a point on the radius.
BOX_PAD_DEG = 1e-6


def format_location(geo: Column) -> Column:
    """``'lat,lon'`` with each double as the JVM prints it (1.0E-4, -0.0, NaN).

    Null when the point or either part is null. ``concat`` (not ``concat_ws``) keeps
    a missing point null instead of turning it into ``''``.
    """
    return F.concat(geo["lat"].cast("string"), F.lit(","), geo["lon"].cast("string"))


def loose_lat_lon(location: Column) -> tuple[Column, Column]:
    """Cheap parse of ``'lat,lon'`` for a first box test; accepts more than a point.

    Every strict point parses here to the same pair, so a box test on these values
    never drops a valid point; :func:`parse_location` then decides.
    """
    lat = F.substring_index(location, ",", 1).try_cast("double")
    lon = F.substring_index(location, ",", -1).try_cast("double")
    return lat, lon


def in_range(lat: Column, lon: Column) -> Column:
    """Finite latitude in [-90, 90] and longitude in [-180, 180]; false for NaN."""
    return (
        lat.isNotNull() & lon.isNotNull()
        & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )


def parse_location(location: Column) -> Column:
    """Strict parse of a stored location into ``struct<lat double, lon double>``.

    Null unless the text is exactly two comma-separated numbers in range. 'NaN',
    'Infinity', spaces, other separators, one or three parts all give null.
    """
    lat, lon = loose_lat_lon(location)
    return F.when(
        location.rlike(POINT_PATTERN) & in_range(lat, lon),
        F.struct(lat.alias("lat"), lon.alias("lon")),
    )


def usable_point(geo: Column) -> Column:
    """True when a status point can be used by place reports (non-null, finite, in range)."""
    return geo.isNotNull() & in_range(geo["lat"], geo["lon"])


def haversine_km(lat: Column, lon: Column, lat0, lon0) -> Column:
    """Great-circle distance in km between (lat, lon) and (lat0, lon0), all in degrees.

    ``2R asin(sqrt(min(1, sin^2(dlat/2) + cos lat0 cos lat sin^2(dlon/2))))``. The
    centre may be Python floats or Columns. Null when any input is null: ``least``
    alone would ignore a null and return a distance for a missing point.
    """
    lat0c = lat0 if isinstance(lat0, Column) else F.lit(float(lat0))
    lon0c = lon0 if isinstance(lon0, Column) else F.lit(float(lon0))
    half = (
        F.pow(F.sin(F.radians(lat - lat0c) / 2), 2)
        + F.cos(F.radians(lat0c)) * F.cos(F.radians(lat)) * F.pow(F.sin(F.radians(lon - lon0c) / 2), 2)
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half)))
    known = lat.isNotNull() & lon.isNotNull() & lat0c.isNotNull() & lon0c.isNotNull()
    return F.when(known, distance)


def check_centre(lat: float, lon: float, km: float) -> None:
    """Reject a report centre that is not finite or out of range."""
    values = {"lat": lat, "lon": lon, "km": km}
    for name, value in values.items():
        if value is None or not math.isfinite(float(value)):
            raise ValueError(f"{name} must be a finite number, got {value!r}")
    if not -90.0 <= lat <= 90.0:
        raise ValueError(f"lat must lie in [-90, 90], got {lat}")
    if not -180.0 <= lon <= 180.0:
        raise ValueError(f"lon must lie in [-180, 180], got {lon}")
    if km < 0:
        raise ValueError(f"km must be at least 0, got {km}")


@dataclass(frozen=True)
class Box:
    """Latitude band plus longitude ranges (None means every longitude)."""

    lat_lo: float
    lat_hi: float
    lon_ranges: tuple[tuple[float, float], ...] | None


def radius_box(lat0: float, lon0: float, km: float, pad: float = BOX_PAD_DEG) -> Box:
    """Smallest lat/lon box around a spherical cap of ``km`` around (lat0, lon0).

    The longitude half-width is ``asin(sin d / cos lat0)``; it is dropped when the cap
    reaches a pole or covers a hemisphere, and split in two when it crosses +-180.
    """
    check_centre(lat0, lon0, km)
    delta = km / EARTH_RADIUS_KM
    dlat = math.degrees(delta)
    lat_lo = max(-90.0, lat0 - dlat - pad)
    lat_hi = min(90.0, lat0 + dlat + pad)
    phi0 = math.radians(lat0)
    if delta >= math.pi / 2 or abs(phi0) + delta >= math.pi / 2:
        return Box(lat_lo, lat_hi, None)
    ratio = min(1.0, math.sin(delta) / math.cos(phi0))
    dlon = math.degrees(math.asin(ratio)) + pad
    lo, hi = lon0 - dlon, lon0 + dlon
    if hi - lo >= 360.0:
        return Box(lat_lo, lat_hi, None)
    if lo < -180.0:
        ranges = ((lo + 360.0, 180.0), (-180.0, hi))
    elif hi > 180.0:
        ranges = ((lo, 180.0), (-180.0, hi - 360.0))
    else:
        ranges = ((lo, hi),)
    return Box(lat_lo, lat_hi, ranges)


def box_predicate(lat: Column, lon: Column, box: Box) -> Column:
    """Plain range comparisons for ``box``; Parquet can use them to skip row groups."""
    pred = lat.between(box.lat_lo, box.lat_hi)
    if box.lon_ranges is not None:
        lon_pred = None
        for lo, hi in box.lon_ranges:
            part = lon.between(lo, hi)
            lon_pred = part if lon_pred is None else (lon_pred | part)
        pred = pred & lon_pred
    return pred
