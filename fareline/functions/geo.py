"""Positions and distances on a spherical Earth, in miles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return true where the `latitude` and `longitude` columns are within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def cartesian_position() -> Column:
    """Convert the `latitude` and `longitude` columns to an Earth-centred Cartesian struct of `AXES`, in miles.

    Unlike degrees, these coordinates have no discontinuity at the poles or the antimeridian.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return F.struct(
        *(
            (component * EARTH_RADIUS_MILES).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        )
    )


def great_circle_miles(here: Column, there: Column) -> Column:
    """Return the great-circle distance between two `cartesian_position` structs, or null if either is null."""
    chord = F.hypot(F.hypot(here.x - there.x, here.y - there.y), here.z - there.z)
    antipodal_chord = F.hypot(
        F.hypot(here.x + there.x, here.y + there.y), here.z + there.z
    )
    return 2 * EARTH_RADIUS_MILES * F.atan2(chord, antipodal_chord)
