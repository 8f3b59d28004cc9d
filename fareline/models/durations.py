"""Trip duration prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.dates import (
    elapsed,
    exact_seconds,
    is_evening_rush,
    is_morning_rush,
    is_weekend,
)
from fareline.functions.money import or_zero
from fareline.models.regression import fit_linear
from fareline.operators.joins import Lookup, look_up
from fareline.plans.building_blocks import (
    STATION_PAIR,
    filter_inter_station_trips,
    with_routes,
)
from fareline.sources.schemas import ROUTES, TRIPS
from fareline.sources.tables import read_tables

# Prior weight of the regression estimate, as a number of observed trips between the same two stations.
_PRIOR_RIDES = 1.0
# Log minutes are clamped to plus or minus this value, so that predictions are always positive and finite.
_LOG_LIMIT = 20.0


def _log_miles() -> Column:
    """Return the log of the trip distance, or null if the distance is missing, non-positive or exceeds the route's."""
    log_distance = F.log("distance_traveled")
    return F.when(log_distance > F.log("distance_miles"), None).otherwise(log_distance)


def _build_features(log_miles: Column) -> dict[str, Column]:
    log_route_miles = F.log("distance_miles")
    log_pace = F.log("estimated_duration_minutes") - log_route_miles
    rush = is_morning_rush("start_time") | is_evening_rush("start_time")
    weekend = is_weekend("trip_date")
    return {
        "miles": or_zero(log_miles),
        "no_miles": log_miles.isNull(),
        "length_if_no_miles": or_zero(F.when(log_miles.isNull(), log_route_miles)),
        "scheduled_pace": or_zero(log_pace),
        "no_schedule": log_pace.isNull(),
        "weekday_rush": rush & ~weekend,
        "weekend": weekend,
    }


def predict_durations(
    history: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Add `predicted_minutes` to `trips` using a model trained on the `actual_minutes` of `history`.

    A regression estimates duration from distance, route schedule and time of day. Historical trips on the same route
    and station pair, if any, are used to impute a missing distance and to correct the estimate by their mean residual.
    The model works in log minutes to limit the effect of outliers, such as a tap-out recorded hours late.
    """
    segment_key = F.struct(
        "route_id", F.least(*STATION_PAIR), F.greatest(*STATION_PAIR)
    ).alias("stretch")
    log_minutes = F.log("actual_minutes")
    log_miles = _log_miles()
    train_df = with_routes(history, routes, "left")
    model = fit_linear(train_df, _build_features(log_miles), log_minutes, "gaussian")
    segment_stats_df = (
        filter_inter_station_trips(train_df)
        .filter(log_miles.isNotNull())
        .groupBy(segment_key)
        .agg(
            F.avg(log_miles).alias("usual_log_miles"),
            (
                F.sum(log_minutes - model.score(_build_features(log_miles)))
                / (F.count("*") + _PRIOR_RIDES)
            ).alias("error"),
        )
    )
    log_prediction = model.score(
        _build_features(F.coalesce(log_miles, "usual_log_miles"))
    ) + or_zero("error")
    minutes = F.exp(
        F.greatest(F.least(log_prediction, F.lit(_LOG_LIMIT)), F.lit(-_LOG_LIMIT))
    )
    lookups = (
        Lookup(routes, "route_id", "left"),
        Lookup(segment_stats_df, "stretch", "left"),
    )
    enriched_df = look_up(
        trips.select("*", segment_key), *lookups, spread_by=["trip_id"]
    )
    return enriched_df.select(*trips.columns, minutes.alias("predicted_minutes"))


def trip_duration_model(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 6, 1)
) -> DataFrame:
    """Return actual and predicted durations for trips on or after `test_from`, training on earlier trips."""
    trips, routes = read_tables(spark, data_dir, TRIPS, ROUTES)
    minutes = exact_seconds(elapsed("start_time", "end_time")).cast("double") / 60
    labelled_df = trips.filter(F.col("end_time") > F.col("start_time")).withColumn(
        "actual_minutes", minutes
    )
    is_train = F.col("trip_date") < test_from
    predictions_df = predict_durations(
        labelled_df.filter(is_train), labelled_df.filter(~is_train), routes
    )
    return predictions_df.select("trip_id", "actual_minutes", "predicted_minutes")
