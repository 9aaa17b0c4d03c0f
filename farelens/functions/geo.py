"""Distance expressions on Spark columns.

Clustering works in plain degrees, like the original study; search radius
and place lookups use great-circle kilometres on a sphere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.constants import EARTH_RADIUS_KM


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def within_box(lat, lon, centre: tuple[float, float], radius_km: float,
               earth_radius_km: float = EARTH_RADIUS_KM) -> Column:
    """A cheap bounding-box test that keeps every point within radius_km.

    It runs before the trigonometry of haversine_km. The box widens with
    latitude, drops the longitude bound near the poles and wraps at the
    antimeridian. A small margin keeps boundary points.
    """
    lat0, lon0 = centre
    ang = radius_km / earth_radius_km
    dlat = math.degrees(ang) * 1.000001 + 1e-9
    lat_ok = _col(lat).between(lat0 - dlat, lat0 + dlat)
    if abs(lat0) + math.degrees(ang) >= 90.0:
        return lat_ok
    dlon = math.degrees(math.asin(min(1.0, math.sin(ang) / math.cos(math.radians(lat0)))))
    dlon = dlon * 1.000001 + 1e-9
    lo, hi = lon0 - dlon, lon0 + dlon
    lon_c = _col(lon)
    if lo < -180.0:
        lon_ok = (lon_c >= lo + 360.0) | (lon_c <= hi)
    elif hi > 180.0:
        lon_ok = (lon_c >= lo) | (lon_c <= hi - 360.0)
    else:
        lon_ok = lon_c.between(lo, hi)
    return lat_ok & lon_ok


def six_decimals(v) -> Column:
    """A double as text with exactly six decimals, rounded half up from its
    exact binary value; the minus sign is kept.

    Spark's decimal cast starts from the shortest decimal form of the
    double, which rounds the same way except when that form is itself a
    tie at the seventh decimal. For those values the exact value M / 2^k is
    compared with the tie in integer decimal arithmetic to pick the side.
    """
    v = _col(v)
    a = F.abs(v)
    s = a.cast("decimal(38,18)")
    t7 = s * F.lit(10_000_000).cast("decimal(38,0)")
    is_tie = (t7 == F.floor(t7)) & (F.pmod(t7, F.lit(10)) == 5)
    k0 = (F.lit(52) - F.floor(F.log2(a))).cast("int")
    m0 = a * F.pow(F.lit(2.0), k0)
    k = F.when(m0 >= 2.0 ** 53, k0 - 1).when(m0 < 2.0 ** 52, k0 + 1).otherwise(k0)
    m = (a * F.pow(F.lit(2.0), k)).cast("decimal(38,0)")
    one = F.lit(1).cast("long")
    p2 = (F.call_function("shiftleft", one, F.least(k, F.lit(62))).cast("decimal(38,0)")
          * F.call_function("shiftleft", one, F.greatest(k - 62, F.lit(0))).cast("decimal(38,0)"))
    below = (m * F.lit(10_000_000).cast("decimal(38,0)")) < (t7.cast("decimal(38,0)") * p2)
    down = ((t7 - F.lit(5)) / F.lit(10)).cast("decimal(38,0)") / F.lit(1_000_000).cast("decimal(38,0)")
    tiny = a < 1e-7
    rounded = F.when(tiny, F.lit(0).cast("decimal(38,6)")).when(
        is_tie & below, down.cast("decimal(38,6)")).otherwise(F.round(s, 6).cast("decimal(38,6)"))
    text = rounded.cast("string")
    return F.when(v.isNull(), F.lit(None)).when(v < 0, F.concat(F.lit("-"), text)).otherwise(text)


def format_geocode(lat, lon, radius_km: float) -> Column:
    """Render a point as the search-area text 'lat,lon,Nkm' with six decimals."""
    return F.concat_ws(",", six_decimals(lat), six_decimals(lon), F.lit(f"{int(round(radius_km))}km"))
