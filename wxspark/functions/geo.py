"""Great-circle distance and Mercator map positions as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius for distances, in km.
EARTH_RADIUS_KM = 6371.0
# Sphere radius of the map projection, in metres.
MAP_RADIUS_M = 6370997.0
# The regional map viewport: lower-left and upper-right corners in degrees.
VIEWPORT = {"lon_min": 19.08, "lat_min": 59.45, "lon_max": 31.59, "lat_max": 70.09}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    Differences are taken in degrees before conversion, so two points placed
    symmetrically about a query point get bit-identical distances and ties
    stay ties. Rounding can lift the term of opposite points above 1, so it is
    held there.
    """
    lat1, lon1, lat2, lon2 = (_col(c).cast("double") for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a latitude and longitude in degrees."""
    phi = F.radians(_col(lat).cast("double"))
    lam = F.radians(_col(lon).cast("double"))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def mercator_x(lon, viewport: dict = VIEWPORT, radius_m: float = MAP_RADIUS_M) -> Column:
    """Map x in metres east of the viewport's west edge."""
    return F.lit(radius_m) * F.radians(_col(lon).cast("double") - F.lit(viewport["lon_min"]))


def mercator_y(lat, viewport: dict = VIEWPORT, radius_m: float = MAP_RADIUS_M) -> Column:
    """Map y in metres north of the viewport's south edge (spherical Mercator)."""
    origin = math.log(math.tan(math.pi / 4 + math.radians(viewport["lat_min"]) / 2))
    phi = F.radians(_col(lat).cast("double"))
    return F.lit(radius_m) * (F.log(F.tan(F.lit(math.pi / 4) + phi / 2)) - F.lit(origin))


def in_viewport(lon, lat, viewport: dict = VIEWPORT) -> Column:
    """True when the position lies inside the viewport, bounds included."""
    lon, lat = _col(lon).cast("double"), _col(lat).cast("double")
    return lon.between(viewport["lon_min"], viewport["lon_max"]) & lat.between(
        viewport["lat_min"], viewport["lat_max"]
    )


def with_map_position(df, lon: str = "longitude", lat: str = "latitude", viewport: dict = VIEWPORT):
    """Add ``x_m``, ``y_m`` and ``in_view`` for the given coordinate columns."""
    return df.withColumns(
        {
            "x_m": mercator_x(lon, viewport),
            "y_m": mercator_y(lat, viewport),
            "in_view": F.coalesce(in_viewport(lon, lat, viewport), F.lit(False)),
        }
    )
