"""Geographic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in kilometres between two points in degrees.

    NULL if any coordinate is NULL; identical points give 0.  The inner term is
    not clamped, so NULL never turns into a number.
    """
    lat1, lng1, lat2, lng2 = (F.col(x) if isinstance(x, str) else x for x in (lat1, lng1, lat2, lng2))
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = (phi2 - phi1) / 2
    half_dlmb = (F.radians(lng2) - F.radians(lng1)) / 2
    inner = F.pow(F.sin(half_dphi), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlmb), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(inner))
