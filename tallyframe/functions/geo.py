"""Geometry on latitude/longitude degrees as column expressions.

Three distance measures are supported:

* ``great_circle``: haversine distance in kilometres on a sphere of radius 6371.
* ``chord``: straight-line distance between unit vectors, from 0 to 2.
* ``planar``: Euclidean distance on raw degrees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MEASURES = ("great_circle", "chord", "planar")


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """``(cos φ cos λ, cos φ sin λ, sin φ)`` for latitude φ and longitude λ."""
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def lat_from_vector(x: Column, y: Column, z: Column) -> Column:
    return F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))


def lon_from_vector(x: Column, y: Column) -> Column:
    return F.degrees(F.atan2(y, x))


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return 2 * radius * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def chord(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    x1, y1, z1 = unit_vector(lat1, lon1)
    x2, y2, z2 = unit_vector(lat2, lon2)
    return F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2) + F.pow(z1 - z2, 2))


def planar(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    return F.sqrt(F.pow(lat1 - lat2, 2) + F.pow(lon1 - lon2, 2))


def distance(measure: str, lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    if measure == "great_circle":
        return great_circle(lat1, lon1, lat2, lon2)
    if measure == "chord":
        return chord(lat1, lon1, lat2, lon2)
    if measure == "planar":
        return planar(lat1, lon1, lat2, lon2)
    raise ValueError(f"unknown distance measure {measure!r}; use one of {MEASURES}")


def distance_py(measure: str, lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same measures on plain floats, for the k centroids kept on the driver."""
    if measure == "planar":
        return math.hypot(lat1 - lat2, lon1 - lon2)
    p1, p2, l1, l2 = map(math.radians, (lat1, lat2, lon1, lon2))
    if measure == "great_circle":
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
        a = min(max(a, 0.0), 1.0)
        return 2 * EARTH_RADIUS_KM * math.atan2(math.sqrt(a), math.sqrt(1 - a))
    if measure == "chord":
        v1 = (math.cos(p1) * math.cos(l1), math.cos(p1) * math.sin(l1), math.sin(p1))
        v2 = (math.cos(p2) * math.cos(l2), math.cos(p2) * math.sin(l2), math.sin(p2))
        return math.sqrt(sum((a - b) ** 2 for a, b in zip(v1, v2)))
    raise ValueError(f"unknown distance measure {measure!r}; use one of {MEASURES}")


def place_py(measure: str, lat: float, lon: float) -> tuple[float, float, float]:
    """Coordinates of a point whose straight-line distances order as ``measure`` does."""
    if measure == "planar":
        return lat, lon, 0.0
    phi, lam = math.radians(lat), math.radians(lon)
    return math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi)
