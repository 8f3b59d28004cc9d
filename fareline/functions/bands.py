"""Usage bands for riders and routes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each band label to its exclusive lower bound on lifetime trips. The last band is the default.
RIDER_SEGMENTS = {
    "Heavy User": 100,
    "Regular User": 50,
    "Occasional User": 10,
    "Light User": None,
}
ROUTE_USAGE = {"High Usage": 1000, "Medium Usage": 500, "Low Usage": None}


def _assign_band(trips: Column, bands: Mapping[str, int | None]) -> Column:
    *upper_labels, default_label = bands
    return F.coalesce(
        *(F.when(trips > bands[label], label) for label in upper_labels),
        F.lit(default_label)
    )


def user_segment(trips: Column) -> Column:
    """Return a rider's segment by lifetime trip count. A null count maps to 'Light User'."""
    return _assign_band(trips, RIDER_SEGMENTS)


def usage_category(trips: Column) -> Column:
    """Return a route's usage band by lifetime trip count. A null count maps to 'Low Usage'."""
    return _assign_band(trips, ROUTE_USAGE)
