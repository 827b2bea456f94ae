"""Map projection and bounding-box expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator (EPSG:3857) sphere radius in metres.
EARTH_RADIUS_M = 6378137.0

# Bounding box of the city the listings come from: (lon_min, lon_max, lat_min, lat_max), inclusive.
CITY_BOX = (-0.55, 0.3, 51.25, 51.70)


def mercator_x(lon: Column | str) -> Column:
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.lit(EARTH_RADIUS_M) * F.radians(lon)


def mercator_y(lat: Column | str) -> Column:
    lat = F.col(lat) if isinstance(lat, str) else lat
    return F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def in_box(lon: Column | str, lat: Column | str, box: tuple = CITY_BOX) -> Column:
    """Both coordinates non-null and inside the box, bounds included."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    x0, x1, y0, y1 = box
    return lon.isNotNull() & lat.isNotNull() & lon.between(x0, x1) & lat.between(y0, y1)
