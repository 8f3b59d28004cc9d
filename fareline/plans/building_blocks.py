"""Transformations shared across plans.

Routes, stations and riders all grow with the data, so no plan forces their broadcast: Spark broadcasts them while
they are small, and beyond that `look_up` salts their hot keys. Plans pre-aggregate trips before a join wherever
that substantially reduces the row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.money import total
from fareline.operators.joins import (
    Lookup,
    estimate_size_bytes,
    look_up,
    will_be_broadcast,
)

STATION_PAIR = ("start_station_id", "end_station_id")

_MAX_TARIFF_BYTES = 8 << 20


def filter_inter_station_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose start and end stations are non-null and different."""
    return trips.filter(F.col("start_station_id") != F.col("end_station_id"))


def with_tariffs(df: DataFrame, modes: DataFrame, how: str = "inner") -> DataFrame:
    """Join the mode name and tariff on `mode_id`.

    The key has too few distinct values to shuffle on, so `modes` is broadcast if it fits in `_MAX_TARIFF_BYTES`.
    """
    return df.join(
        (
            F.broadcast(modes)
            if estimate_size_bytes(modes) <= _MAX_TARIFF_BYTES
            else modes
        ),
        "mode_id",
        how,
    )


def with_routes(trips: DataFrame, routes: DataFrame, how: str = "inner") -> DataFrame:
    """Join each trip to its route."""
    return look_up(trips, Lookup(routes, "route_id", how), spread_by=["trip_id"])


def with_modes(
    trips: DataFrame, routes: DataFrame, modes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each trip to its route and mode. An inner join keeps only the trips that match both."""
    return with_tariffs(with_routes(trips, routes, how), modes, how)


def aggregate_trips(
    trips: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate trips by `keys` into totals that `roll_up` can combine, plus any named `extra_aggs`.

    Spark prunes the aggregates that a plan does not use.
    """
    return trips.groupBy(*keys).agg(
        F.count("*").alias("total_trips"),
        total("fare_paid").alias("total_revenue"),
        total("distance_traveled").alias("total_distance"),
        F.count("distance_traveled").alias("measured_trips"),
        F.min("trip_date").alias("first_trip_date"),
        F.max("trip_date").alias("last_trip_date"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def aggregate_with_routes(
    trips: DataFrame, routes: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Apply `aggregate_trips` by `route_id` and `keys`, then join the result to `routes`."""
    return look_up(
        aggregate_trips(trips, "route_id", *keys),
        Lookup(routes, "route_id", how),
        spread_by=keys,
        like=trips,
    )


def pre_aggregate_trips(
    trips: DataFrame, routes: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Return partial aggregates joined to `routes`, as input to a `roll_up` that drops the route.

    Unlike `aggregate_with_routes`, this may return several rows per route and key: a broadcast join needs no shuffle
    or skew sampling, so in that case each trip is emitted as its own partial aggregate. The size of `routes` is
    estimated as passed in, so select only the required columns first.
    """
    if not will_be_broadcast(routes):
        return aggregate_with_routes(trips, routes, *keys, how=how)
    per_trip_totals = {
        "total_trips": F.lit(1).cast("bigint"),
        "total_revenue": F.col("fare_paid"),
        "total_distance": F.col("distance_traveled"),
        "measured_trips": F.isnotnull("distance_traveled").cast("bigint"),
        **dict.fromkeys(("first_trip_date", "last_trip_date"), F.col("trip_date")),
    }
    return (
        trips.withColumns(per_trip_totals)
        .select("route_id", *keys, *per_trip_totals)
        .join(routes, "route_id", how)
    )


def roll_up(totals: DataFrame, *keys: Column | str, **extra_aggs: Column) -> DataFrame:
    """Re-aggregate the output of `aggregate_trips` to a coarser grain, adding any named `extra_aggs`."""
    return totals.groupBy(*keys).agg(
        F.sum("total_trips").alias("total_trips"),
        total("total_revenue").alias("total_revenue"),
        total("total_distance").alias("total_distance"),
        F.sum("measured_trips").alias("measured_trips"),
        F.min("first_trip_date").alias("first_trip_date"),
        F.max("last_trip_date").alias("last_trip_date"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def top_by(count: str, *field_cols: str) -> Column:
    """Build an aggregate that returns the row with the highest `count` as a struct.

    Ties are broken by `field_cols` in ascending order, so list tie-breakers before payload columns.
    """
    return F.min(F.struct((-F.col(count)).alias("_rank"), *field_cols))
