"""Rider churn prediction."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.models.regression import fit_linear
from fareline.settings import RUN_DATE
from fareline.sources.schemas import TRIPS
from fareline.sources.scratch import Materialized
from fareline.sources.tables import read_table

HORIZON_DAYS = 90


def _aggregate_history(cutoff: date, horizon_days: int) -> Column:
    """Aggregate a rider's active days into activity metrics as of `cutoff` and a churn label for the next horizon."""
    days_before_cutoff = F.datediff(F.lit(cutoff), "trip_date")
    days_since_trip = F.when(days_before_cutoff >= 0, days_before_cutoff)
    return F.struct(
        F.min(days_since_trip).alias("days_idle"),
        F.max(days_since_trip).alias("tenure"),
        F.count(days_since_trip).alias("active_days"),
        F.count_if(days_since_trip < 30).alias("last_month"),
        F.count_if(days_since_trip < 90).alias("last_quarter"),
        (F.count_if(days_before_cutoff.between(-horizon_days, -1)) == 0).alias(
            "churned"
        ),
    )


def _build_features(history: Column) -> dict[str, Column]:
    avg_gap_days = (history.tenure - history.days_idle + 30) / history.active_days
    return {
        "idle": F.log1p(history.days_idle),
        "overdue": F.log1p(history.days_idle / avg_gap_days),
        "active_days": F.log(history.active_days),
        "last_month": F.log1p(history.last_month),
        "last_quarter": F.log1p(history.last_quarter),
    }


def predict_churn(
    trips: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the churn probability and actual outcome for each rider with a trip on or before `cutoff`.

    Churn means no trips in the next `horizon_days`. A logistic regression on recency and frequency is trained on a
    snapshot one horizon earlier, whose labels are complete by `cutoff`. Later trips affect only the `churned` column.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    riders = Materialized(
        trips.select("user_id", "trip_date")
        .distinct()
        .groupBy("user_id")
        .agg(
            _aggregate_history(train_cutoff, horizon_days).alias("past"),
            _aggregate_history(cutoff, horizon_days).alias("present"),
        )
    ).rows
    train_history = F.col("past")
    current_history = F.col("present")
    model = fit_linear(
        riders.filter(train_history.active_days > 0),
        _build_features(train_history),
        train_history.churned,
        "binomial",
    )
    probability = 1 / (1 + F.exp(-model.score(_build_features(current_history))))
    return riders.filter(current_history.active_days > 0).select(
        "user_id",
        "present.days_idle",
        "present.churned",
        probability.alias("churn_probability"),
    )


def rider_churn(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict rider churn, backtested on the last 90 days by default."""
    return predict_churn(
        read_table(spark, data_dir, TRIPS),
        as_of - timedelta(days=horizon_days),
        horizon_days,
    )
