"""Rider-level analytics: spending trends, mode preferences and commute patterns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.dates import (
    is_morning_rush,
    is_weekend,
    month_from_index,
    month_index,
)
from fareline.functions.money import TOTAL, ratio
from fareline.operators.series import fill_gaps
from fareline.plans.building_blocks import (
    STATION_PAIR,
    filter_inter_station_trips,
    top_by,
    aggregate_trips,
    with_tariffs,
)
from fareline.plans.reports import aggregate_by_mode_and_rider
from fareline.sources.schemas import MODES, ROUTES, TRIPS, USERS
from fareline.sources.tables import read_table, read_tables


def label_riders(users: DataFrame, mail_domain: str = "riders.example") -> DataFrame:
    """Derive standard labels from `user_id`. The phone label uses only four digits, so it may not be unique."""
    user_id_str = F.col("user_id").cast("string")
    return users.select(
        "user_id",
        F.concat(F.lit("user_"), user_id_str).alias("account_name"),
        F.concat(F.lit("user"), user_id_str, F.lit(f"@{mail_domain}")).alias(
            "mail_alias"
        ),
        F.concat(F.lit("555-"), F.lpad(user_id_str, 4, "0"), F.lit("00")).alias(
            "phone_label"
        ),
    )


def rider_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the standard account name, mail alias and phone label for each rider."""
    return label_riders(read_table(spark, data_dir, USERS))


def build_spending_series(trips: DataFrame) -> DataFrame:
    """Return one row per rider and month from their first to last active month, filling gaps with zeros."""
    monthly = aggregate_trips(
        trips, "user_id", month_index("trip_date").alias("period")
    )
    series = fill_gaps(
        monthly.select("user_id", "period", "total_trips", "total_revenue"),
        "period",
        ["user_id"],
    )
    rider_window = Window.partitionBy("user_id").orderBy("period")
    spent = F.col("total_revenue")
    return series.select(
        "user_id",
        month_from_index("period").alias("month"),
        "total_trips",
        spent.alias("total_spent"),
        (spent - F.lag(spent).over(rider_window)).cast(TOTAL).alias("spent_change"),
        F.sum(spent).over(rider_window).cast(TOTAL).alias("spent_to_date"),
    )


def spending_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rider's gap-filled monthly spending, with month-over-month change and running total."""
    return build_spending_series(read_table(spark, data_dir, TRIPS))


def rank_rider_modes(
    trips: DataFrame, routes: DataFrame, modes: DataFrame
) -> DataFrame:
    """Rank the known modes each rider used by trip count, breaking ties by mode name ascending."""
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("total_trips"), "mode_name", "mode_id"
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return with_tariffs(aggregate_by_mode_and_rider(trips, routes), modes).select(
        "user_id",
        "mode_id",
        "mode_name",
        "total_trips",
        F.col("total_revenue").alias("total_spent"),
        ratio("total_trips", F.sum("total_trips").over(unbounded_window)).alias(
            "trip_share"
        ),
        F.row_number().over(rank_window).alias("preference_rank"),
    )


def mode_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rider's trips and spending by mode."""
    return rank_rider_modes(*read_tables(spark, data_dir, TRIPS, ROUTES, MODES))


def find_commutes(trips: DataFrame) -> DataFrame:
    """Find each rider's most frequent station pair in the weekday morning rush, and count days with a return trip.

    Both directions of a pair are aggregated into one row per day, which avoids a self-join to find return trips.
    """
    is_ascending = F.col("start_station_id") < F.col("end_station_id")

    def aggregate_direction(
        start_col: str, end_col: str, is_outbound: Column
    ) -> Column:
        morning_start = F.when(
            is_outbound & is_morning_rush("start_time"), F.col("start_time")
        )
        return F.struct(
            F.col(start_col).alias("start_station_id"),
            F.col(end_col).alias("end_station_id"),
            F.count(morning_start).alias("rides"),
            (
                F.max(F.when(~is_outbound, F.col("start_time"))) > F.min(morning_start)
            ).alias("returned"),
        )

    daily_commutes = (
        filter_inter_station_trips(trips)
        .filter(~is_weekend("trip_date"))
        .groupBy(
            "user_id",
            "trip_date",
            F.least(*STATION_PAIR).alias("low"),
            F.greatest(*STATION_PAIR).alias("high"),
        )
        .agg(
            F.array(
                aggregate_direction("low", "high", is_ascending),
                aggregate_direction("high", "low", ~is_ascending),
            ).alias("ways")
        )
        .select("user_id", F.inline("ways"))
        .filter(F.col("rides") > 0)
    )
    pair_totals = daily_commutes.groupBy("user_id", *STATION_PAIR).agg(
        F.sum("rides").alias("rides"),
        F.count("*").alias("commute_days"),
        F.count_if("returned").alias("return_days"),
    )
    top_pair = top_by("rides", *STATION_PAIR, "commute_days", "return_days").dropFields(
        "_rank"
    )
    return (
        pair_totals.groupBy("user_id")
        .agg(F.sum("rides").alias("morning_trips"), top_pair.alias("usual"))
        .select("user_id", "morning_trips", "usual.*")
    )


def commute_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rider's most frequent morning commute and how often it has a same-day return trip."""
    return find_commutes(read_table(spark, data_dir, TRIPS))
