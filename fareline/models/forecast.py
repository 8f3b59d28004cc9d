"""Forecast daily trips per route as an exponentially smoothed level times a weekday seasonality factor."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.money import or_zero
from fareline.settings import RUN_DATE
from fareline.sources.schemas import TRIPS
from fareline.sources.scratch import Materialized
from fareline.sources.tables import read_table

HORIZON_DAYS = 28
# Candidate smoothing half-lives, in days. The first is the default when history is too short to backtest.
_HALF_LIVES = (28, 7, 14, 56, 112, 224)
# Weight, in trips, of the network-wide prior on each route's weekday distribution.
_PRIOR_TRIPS = 50


def _sum_by_weekday(trips: Column) -> Column:
    return F.array(
        *(
            or_zero(F.sum(F.when(F.weekday("trip_date") == day, trips)))
            for day in range(7)
        )
    )


def _forecast_by_half_life(
    daily_counts: DataFrame,
    start: date,
    days: int,
    half_lives: Sequence[int],
    weekday_prior: list[float],
) -> DataFrame:
    """Forecast from counts before `start`, with one row per route and day and a `half_life_<n>` column per half-life."""
    age = F.datediff(F.lit(start), "trip_date")

    def smoothed_level(half_life: int) -> Column:
        # The denominator includes zero-trip days since the route's first trip and spans at least a week.
        decay = 0.5 ** (1 / half_life)
        weighted_days = (
            decay * (1 - F.pow(decay, F.greatest(F.max(age), F.lit(7)))) / (1 - decay)
        )
        return F.sum(F.col("trips") * F.pow(decay, age)) / weighted_days

    levels = {
        f"half_life_{half_life}": smoothed_level(half_life) for half_life in half_lives
    }
    route_stats = (
        daily_counts.filter(age > 0)
        .groupBy("route_id")
        .agg(
            F.sum("trips").alias("all_trips"),
            _sum_by_weekday(F.col("trips")).alias("weekday_trips"),
            _sum_by_weekday(F.when(age <= 7, F.col("trips"))).alias("last_week"),
            *(value.alias(name) for name, value in levels.items()),
        )
    )
    weekday = F.weekday("trip_date")
    weekday_share = (
        F.get("weekday_trips", weekday)
        + _PRIOR_TRIPS * F.get(F.lit(weekday_prior), weekday)
    ) / (F.col("all_trips") + _PRIOR_TRIPS)
    return (
        route_stats.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .withColumn("trip_date", F.date_add(F.lit(start), "ahead"))
        .join(
            daily_counts.filter(age.between(1 - days, 0)),
            ["route_id", "trip_date"],
            "left",
        )
        .select(
            "route_id",
            "trip_date",
            or_zero("trips").alias("actual_trips"),
            F.get("last_week", weekday).alias("naive_trips"),
            *((7 * weekday_share * F.col(name)).alias(name) for name in levels),
        )
    )


def forecast_demand(
    trips: DataFrame, start: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return daily forecast, actual and naive baseline trip counts from `start`, for each route with earlier trips.

    The naive baseline repeats the last week. The half-life is selected by backtesting each candidate on the period
    just before `start`. Trips on or after `start` are used only for `actual_trips`.
    """
    counts = trips.groupBy("route_id", "trip_date").agg(F.count("*").alias("trips"))
    daily_counts = Materialized(
        counts,
        weekdays=_sum_by_weekday(F.when(F.col("trip_date") < start, F.col("trips"))),
    )
    weekday_totals = daily_counts.measures["weekdays"]
    weekday_prior = [
        (count + 1) / (sum(weekday_totals) + 7) for count in weekday_totals
    ]

    backtest = _forecast_by_half_life(
        daily_counts.rows,
        start - timedelta(days=days),
        days,
        _HALF_LIVES,
        weekday_prior,
    )
    residuals = (
        F.col(f"half_life_{half_life}") - F.col("actual_trips")
        for half_life in _HALF_LIVES
    )
    squared_errors = backtest.agg(
        *(or_zero(F.sum(residual * residual)) for residual in residuals)
    ).first()
    best_half_life = _HALF_LIVES[squared_errors.index(min(squared_errors))]
    return _forecast_by_half_life(
        daily_counts.rows, start, days, [best_half_life], weekday_prior
    ).withColumnRenamed(f"half_life_{best_half_life}", "forecast_trips")


def demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily trips per route over a holdout period (four weeks by default) ending on `as_of`."""
    return forecast_demand(
        read_table(spark, data_dir, TRIPS), as_of - timedelta(days=days - 1), days
    )
