"""Spherical distance and the New York Long Island state plane, as column arithmetic.

Both run as built-in Spark math, so a trip table of any size is processed inside
whole-stage codegen with no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles used for great-circle distances.
EARTH_RADIUS_MILES = 3956.0

# EPSG:2263, NAD83 / New York Long Island (ftUS): Lambert conformal conic, two
# standard parallels, on the GRS80 ellipsoid.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
LCC_LAT1 = 41.0 + 2.0 / 60.0
LCC_LAT2 = 40.0 + 40.0 / 60.0
LCC_LAT0 = 40.0 + 10.0 / 60.0
LCC_LON0 = -74.0
LCC_FALSE_EASTING_M = 300000.0
LCC_FALSE_NORTHING_M = 0.0
US_SURVEY_FOOT_M = 1200.0 / 3937.0

# One square mile in square feet.
SQFT_PER_SQMI = 27878400.0


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_miles(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance; the asin argument is capped at 1 (NULL stays NULL)."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(h))


def _lcc_constants():
    f = 1.0 / GRS80_INV_F
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

    def t(phi):
        s = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (LCC_LAT1, LCC_LAT2, LCC_LAT0))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = GRS80_A * big_f * t(p0) ** n
    return e, n, big_f, rho0


def project_xy(lon, lat) -> tuple[Column, Column]:
    """Lon/lat in degrees to EPSG:2263 easting and northing in US survey feet.

    Snyder's ellipsoidal Lambert conformal conic (Map Projections: A Working
    Manual, 1987, chapter 15) with no datum shift.
    """
    e, n, big_f, rho0 = _lcc_constants()
    phi = F.radians(_c(lat))
    s = F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - s * e) / (F.lit(1.0) + s * e), e / 2)
    rho = F.lit(GRS80_A * big_f) * F.pow(t, n)
    theta = (F.radians(_c(lon)) - F.lit(math.radians(LCC_LON0))) * n
    x = (rho * F.sin(theta) + F.lit(LCC_FALSE_EASTING_M)) / F.lit(US_SURVEY_FOOT_M)
    y = (F.lit(rho0) - rho * F.cos(theta) + F.lit(LCC_FALSE_NORTHING_M)) / F.lit(US_SURVEY_FOOT_M)
    return x, y


def project_point_struct(pt) -> Column:
    """A struct<x, y> in lon/lat projected to a struct<x, y> in state-plane feet."""
    x, y = project_xy(pt["x"], pt["y"])
    return F.struct(x.alias("x"), y.alias("y"))
