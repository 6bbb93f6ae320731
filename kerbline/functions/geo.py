"""Distances on a spherical Earth. A position is a struct of ``latitude`` and ``longitude``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def great_circle_km(from_col: str, to_col: str) -> Column:
    """Return the haversine distance in km between two position columns; null if either is null."""
    haversine = f"""
        pow(sin(radians({to_col}.latitude - {from_col}.latitude) / 2), 2)
        + cos(radians({from_col}.latitude)) * cos(radians({to_col}.latitude))
          * pow(sin(radians({to_col}.longitude - {from_col}.longitude) / 2), 2)
    """
    distance = f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))"
    return F.expr(f"IF({from_col} IS NULL OR {to_col} IS NULL, NULL, {distance})")


def space_coordinates(position: str) -> Column:
    """Convert a position to Cartesian ``x``, ``y`` and ``z`` coordinates in kilometres.

    The origin is a corner of the Earth's bounding box. A grid on these coordinates needs no
    special handling for the poles or the antimeridian, and the difference between two positions
    along any axis never exceeds their great-circle distance.
    """
    latitude = f"radians({position}.latitude)"
    longitude = f"radians({position}.longitude)"
    return F.expr(f"""struct(
        {EARTH_RADIUS_KM} * (1 + cos({latitude}) * cos({longitude})) AS x,
        {EARTH_RADIUS_KM} * (1 + cos({latitude}) * sin({longitude})) AS y,
        {EARTH_RADIUS_KM} * (1 + sin({latitude})) AS z
    )""")
