"""Test the accuracy of models and estimates on held-out data, and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fareline.models.churn import predict_churn, rider_churn
from fareline.models.clusters import cluster_riders, rider_clusters
from fareline.models.durations import trip_duration_model
from fareline.models.forecast import demand_forecast, forecast_demand
from fareline.models.recommendations import route_recommendations
from fareline.plans.sketches import approx_unique_riders
from fareline.plans.trips import sample_trips
from fareline.settings import SLICE_ROWS
from fareline.sources.schemas import TRIPS
from fareline.sources.tables import read_table
from tests.builders import to_dataframe, sorted_values, make_trip, write_source
from tests.comparison import assert_same_result, run_sql
from tests.datasets import edge_case_tables


@pytest.fixture(params=["region_dir", "awkward_dir", "small_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_churn_features_and_labels_match_sql_and_probabilities_are_valid(
    spark, any_dir
):
    predicted = rider_churn(spark, any_dir).toArrow()
    reference_sql = """
        SELECT user_id, (DATE '2024-05-26' - max(trip_date) FILTER (trip_date <= '2024-05-26'))::INT AS days_idle,
               NOT bool_or(trip_date BETWEEN '2024-05-27' AND '2024-08-24') AS churned
        FROM trips GROUP BY user_id HAVING days_idle IS NOT NULL
    """
    assert_same_result(
        predicted.drop_columns("churn_probability"), run_sql(any_dir, reference_sql)
    )
    assert predicted.to_pandas().churn_probability.between(0, 1).all()


def test_churn_model_has_high_auc_and_is_calibrated(spark, region_dir):
    riders = rider_churn(spark, region_dir).toPandas()
    churned, retained = (
        riders.churn_probability[riders.churned == label].to_numpy()
        for label in (True, False)
    )
    assert (churned[:, None] > retained).mean() > 0.8
    assert riders.churn_probability.mean() == pytest.approx(
        riders.churned.mean(), abs=0.1
    )


def test_churn_ignores_trips_after_cutoff(spark, town_dir):
    trips = read_table(spark, town_dir, TRIPS)
    cutoff = date(2024, 5, 26)
    with_holdout, without_holdout = (
        dict(predict_churn(df, cutoff).select("user_id", "churn_probability").collect())
        for df in (trips, trips.where(F.col("trip_date") <= cutoff))
    )
    assert with_holdout == pytest.approx(without_holdout)


def test_near_identical_riders_populate_all_clusters(spark):
    trips = spark.range(64_000).selectExpr(
        "id div 1000 AS user_id",
        "DATE '2024-08-05' AS trip_date",
        """make_timestamp_ntz(2024, 8, 5, CASE WHEN id % 1000 <= 300 + user_id % 8 THEN 8
                                               WHEN id % 1000 >= 699 - user_id div 8 THEN 18 ELSE 12 END, 0, 0)
           AS start_time""",
    )
    sizes = Counter(row.cluster for row in cluster_riders(trips).collect())
    assert sizes.keys() == {0, 1, 2, 3} and min(sizes.values()) >= 8


@pytest.mark.parametrize("any_dir", ["region_dir", "awkward_dir"], indirect=True)
def test_clustering_converges_with_low_inertia(spark, any_dir):
    clustered = rider_clusters(spark, any_dir).toArrow()
    reference_sql = """
        SELECT user_id, avg((hour(start_time) IN (7, 8, 9))::INT) AS morning_share,
               avg((hour(start_time) IN (17, 18, 19))::INT) AS evening_share,
               avg((isodow(trip_date) > 5)::INT) AS weekend_share
        FROM trips GROUP BY user_id
    """
    assert_same_result(
        clustered.drop_columns("cluster"), run_sql(any_dir, reference_sql)
    )
    riders = clustered.to_pandas()
    points = riders.filter(like="_share").to_numpy()
    labels = riders.cluster.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_identical_riders_form_one_cluster(spark):
    trips = to_dataframe(
        spark, TRIPS, [make_trip(rider, user_id=rider) for rider in range(3)]
    )
    assert sorted_values(cluster_riders(trips), "cluster") == [(0,)] * 3


def test_forecast_actuals_and_baseline_match_sql_and_predictions_are_valid(
    spark, any_dir
):
    forecast = demand_forecast(spark, any_dir).toArrow()
    reference_sql = """
        SELECT route_id, DATE '2024-07-28' + ahead AS trip_date,
               count(*) FILTER (trips.trip_date = DATE '2024-07-28' + ahead) AS actual_trips,
               count(*) FILTER (trips.trip_date = DATE '2024-07-21' + ahead % 7) AS naive_trips
        FROM (SELECT DISTINCT route_id, unnest(range(28))::INT AS ahead FROM trips WHERE trip_date < '2024-07-28')
        JOIN trips USING (route_id) GROUP BY route_id, ahead
    """
    assert_same_result(
        forecast.drop_columns("forecast_trips"), run_sql(any_dir, reference_sql)
    )
    assert (
        forecast.to_pandas().forecast_trips.between(0, np.inf, inclusive="left").all()
    )


def test_forecast_beats_seasonal_naive_and_zero_baselines(spark, region_dir):
    forecast = demand_forecast(spark, region_dir).toPandas()
    predictions = (forecast.forecast_trips, forecast.naive_trips, 0)
    model_sse, naive_sse, zero_sse = (
        ((pred - forecast.actual_trips) ** 2).sum() for pred in predictions
    )
    assert model_sse < min(0.8 * naive_sse, zero_sse)


def test_forecast_ignores_trips_in_forecast_period(spark, town_dir):
    trips = read_table(spark, town_dir, TRIPS)
    start = date(2024, 7, 28)
    with_holdout, without_holdout = (
        {row[:2]: row.forecast_trips for row in forecast_demand(df, start).collect()}
        for df in (trips, trips.where(F.col("trip_date") < start))
    )
    assert with_holdout == pytest.approx(without_holdout)


TRIP_DURATIONS_SQL = """
    SELECT trip_id, (epoch_us(end_time) - epoch_us(start_time)) / 60e6 AS actual_minutes
    FROM trips WHERE end_time > start_time
"""


def test_predicts_positive_duration_for_every_held_out_trip(spark, any_dir):
    predicted = trip_duration_model(spark, any_dir).toArrow()
    held_out = run_sql(any_dir, f"{TRIP_DURATIONS_SQL} AND trip_date >= '2024-06-01'")
    assert_same_result(predicted.drop_columns("predicted_minutes"), held_out)
    assert (
        predicted.to_pandas()
        .predicted_minutes.between(0, np.inf, inclusive="neither")
        .all()
    )


def test_duration_model_beats_median_baseline(spark, region_dir):
    trips = trip_duration_model(spark, region_dir).toPandas()
    median = np.median(
        run_sql(region_dir, f"{TRIP_DURATIONS_SQL} AND trip_date < '2024-06-01'")[
            "actual_minutes"
        ]
    )
    model_mae, baseline_mae = (
        (pred - trips.actual_minutes).abs().mean()
        for pred in (trips.predicted_minutes, median)
    )
    assert model_mae < 0.5 * baseline_mae


def test_duration_model_ignores_held_out_end_times(spark, awkward_dir, tmp_path):
    tables = edge_case_tables(seed=1)
    for row in tables[TRIPS]:
        if (
            row["trip_date"] >= date(2024, 6, 1)
            and row["end_time"]
            and row["end_time"] > row["start_time"]
        ):
            row["end_time"] += timedelta(hours=3)
    original, altered = (
        dict(trip_duration_model(spark, data_dir).drop("actual_minutes").collect())
        for data_dir in (awkward_dir, write_source(tmp_path, tables))
    )
    assert original == pytest.approx(altered)


def routes_by_rider(data_dir, condition):
    routes = defaultdict(set)
    for row in run_sql(
        data_dir, f"SELECT DISTINCT user_id, route_id FROM trips WHERE {condition}"
    ).to_pylist():
        routes[row["user_id"]].add(row["route_id"])
    return routes


def test_recommends_up_to_three_unseen_routes_per_rider(spark, configure, any_dir):
    configure({SLICE_ROWS.key: 10})
    history = routes_by_rider(any_dir, "trip_date < '2024-05-01'")
    known_routes = set().union(*history.values())
    recommendations = defaultdict(list)
    for row in sorted(route_recommendations(spark, any_dir).collect()):
        recommendations[row.user_id].append(row)
    assert recommendations.keys() <= history.keys()
    for rider, seen_routes in history.items():
        rows, scores = recommendations[rider], [
            row.score for row in recommendations[rider]
        ]
        assert [row.suggestion_rank for row in rows] == [1, 2, 3][
            : len(known_routes - seen_routes)
        ]
        assert len(
            {row.route_id for row in rows} & (known_routes - seen_routes)
        ) == len(rows)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()


def test_recommendation_hit_rate_beats_popularity_baseline(spark, region_dir):
    history = routes_by_rider(region_dir, "trip_date < '2024-05-01'")
    held_out = routes_by_rider(region_dir, "trip_date >= '2024-05-01'")
    rider_counts = Counter(route for routes in history.values() for route in routes)
    popular = sorted(rider_counts, key=lambda route: (-rider_counts[route], route))
    baseline_routes = {
        rider: [route for route in popular if route not in seen][:3]
        for rider, seen in history.items()
    }
    baseline_hits = sum(
        not held_out[rider].isdisjoint(routes)
        for rider, routes in baseline_routes.items()
    )
    recommendations = route_recommendations(spark, region_dir).collect()
    assert (
        len(
            {
                row.user_id
                for row in recommendations
                if row.route_id in held_out[row.user_id]
            }
        )
        > 1.5 * baseline_hits
    )


def test_approx_unique_riders_is_within_tolerance_for_every_group(spark, any_dir):
    reference_sql = """
        SELECT date_trunc('month', trip_date)::DATE, mode_id, count(*), count(DISTINCT user_id)
        FROM trips JOIN routes USING (route_id) JOIN transportation_modes USING (mode_id) GROUP BY CUBE (1, 2)
    """
    exact = {
        row[:3]: row[3]
        for row in (
            tuple(row.values()) for row in run_sql(any_dir, reference_sql).to_pylist()
        )
    }
    estimated = {
        row[:3]: row.approx_users
        for row in approx_unique_riders(spark, any_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_trip_sample_is_representative(spark, region_dir):
    sample = sample_trips(spark, region_dir).toPandas()
    trips = read_table(spark, region_dir, TRIPS).select(*sample.columns[1:]).toPandas()
    assert sorted(sample.sample_rank) == list(range(1, 12_001))
    assert sample.trip_id.is_unique and len(sample.merge(trips)) == 12_000
    assert abs(sample.sample_rank.corr(sample.trip_id)) < 0.05
    is_sampled = trips.trip_id.isin(sample.trip_id)
    for feature in (
        trips.user_id,
        trips.trip_date.astype(str).str[:7],
        pd.qcut(trips.trip_id, 10, labels=False),
    ):
        drift = (
            feature[is_sampled]
            .value_counts(normalize=True)
            .sub(feature.value_counts(normalize=True), fill_value=0)
        )
        assert drift.abs().max() < 0.02


def test_sample_returns_all_trips_when_size_exceeds_row_count(spark, awkward_dir):
    sample = sample_trips(spark, awkward_dir).toArrow()
    all_trips = run_sql(
        awkward_dir,
        "SELECT trip_id, user_id, route_id, trip_date, fare_paid FROM trips",
    )
    assert_same_result(sample.drop_columns("sample_rank"), all_trips)
    assert sorted(sample["sample_rank"].to_pylist()) == list(
        range(1, len(all_trips) + 1)
    )
