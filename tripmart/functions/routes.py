"""Route expressions over the ``stops`` list: JSON text, countries, valid points, length.

Everything here is built from Spark's higher-order array functions, so it runs inside
whole-stage code generation with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.entities import STOP

STOPS_TYPE = T.ArrayType(STOP)
# Stops with coordinates as exact decimals, with room for all digits that a double is written with.
EXACT_STOPS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("country", T.StringType()),
            T.StructField("loc", T.ArrayType(T.DecimalType(38, 30))),
        ]
    )
)

# Mean Earth radius in kilometres used for great-circle lengths.
EARTH_RADIUS_KM = 6371.0088


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stops_to_json(c: Column | str) -> Column:
    """Route list to compact JSON text; NULL struct fields are omitted, NULL stays NULL."""
    return F.to_json(_c(c))


def stops_from_json(c: Column | str) -> Column:
    """JSON route text back to the typed list (the exact inverse of ``stops_to_json``)."""
    return F.from_json(_c(c), STOPS_TYPE)


def first_country(stops: Column | str) -> Column:
    """Upper-cased country of the first stop; NULL when missing or the list is empty."""
    return F.upper(F.try_element_at(_c(stops), F.lit(1)).getField("country"))


def lat_of(loc: Column) -> Column:
    return F.try_element_at(loc, F.lit(1))


def lon_of(loc: Column) -> Column:
    return F.try_element_at(loc, F.lit(2))


def grid_cell(degrees: Column, decimals: int) -> Column:
    """Number of the grid cell, ``10 ** -decimals`` degrees wide, that holds exact decimal degrees."""
    return (F.floor(degrees, F.lit(decimals)) * 10**decimals).cast("long")


def valid_loc(loc: Column) -> Column:
    """True for ``[lat, lon]`` with two non-NULL values in range, and not ``[0, 0]``."""
    lat, lon = lat_of(loc), lon_of(loc)
    return F.coalesce(
        (F.size(loc) == 2)
        & lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & ~((lat == 0.0) & (lon == 0.0)),
        F.lit(False),
    )


def valid_points(stops: Column | str) -> Column:
    """The stops with a valid location, in list order, as ``struct(lat, lon)``."""
    kept = F.filter(_c(stops), lambda s: s.isNotNull() & valid_loc(s.getField("loc")))
    return F.transform(
        kept,
        lambda s: F.struct(
            lat_of(s.getField("loc")).alias("lat"), lon_of(s.getField("loc")).alias("lon")
        ),
    )


def haversine_km(a: Column, b: Column) -> Column:
    """Great-circle distance in km between two ``struct(lat, lon)`` points in degrees."""
    phi1, phi2 = F.radians(a.getField("lat")), F.radians(b.getField("lat"))
    dphi = phi2 - phi1
    dlmb = F.radians(b.getField("lon")) - F.radians(a.getField("lon"))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def route_length_km(stops: Column | str) -> Column:
    """Sum of great-circle legs between consecutive valid stops; 0.0 below two points."""
    pts = valid_points(stops)
    n = F.size(pts)
    legs = F.zip_with(
        F.slice(pts, 1, n - 1), F.slice(pts, 2, n - 1), lambda a, b: haversine_km(a, b)
    )
    total = F.aggregate(legs, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n >= 2, total).otherwise(F.lit(0.0))


def route_countries(stops: Column | str) -> Column:
    """Distinct upper-cased non-NULL countries of the route, sorted ascending."""
    countries = F.transform(
        F.filter(_c(stops), lambda s: s.isNotNull() & s.getField("country").isNotNull()),
        lambda s: F.upper(s.getField("country")),
    )
    return F.array_sort(F.array_distinct(countries))


def stop_count(stops: Column | str) -> Column:
    """Number of non-NULL elements of the route."""
    return F.size(F.filter(_c(stops), lambda s: s.isNotNull()))
