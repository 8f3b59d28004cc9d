"""Tests for the reports, covering hand-calculated results for `small_tables` and boundary cases."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fareline.functions.bands import usage_category, user_segment
from fareline.functions.dates import months_before
from fareline.plans import reports
from fareline.plans.dashboards import user_dashboard
from fareline.plans.fares import journey_candidates, price_journeys
from fareline.plans.filters import compute_filtered_kpis
from fareline.plans.journeys import sessionize_journeys
from fareline.plans.loyalty import count_active_riders
from fareline.plans.summaries import rider_month_totals
from fareline.quality.reconciliation import lagged_trip_cost
from fareline.sources.schemas import MODES, ROUTES, TRIPS, USERS
from fareline.sources.tables import read_tables
from tests.builders import to_dataframe, sorted_values, make_trip, values

AS_OF = date(2024, 8, 31)


def test_monthly_spending_is_sorted_by_month_and_spend_descending(spark, small_dir):
    assert values(reports.monthly_user_spending(spark, small_dir)) == [
        (1, "rider1", 2024, 8, 3, "12.00", "6.00", "4.00", "Metro"),
        (3, "rider3", 2024, 8, 1, "1.00", "1.00", "1.00", None),
        (2, "rider2", 2024, 2, 1, "4.00", "3.00", "4.00", "Metro"),
        (1, "rider1", 2024, 2, 1, "2.50", "2.00", "2.50", "Tram"),
        (2, "rider2", 2023, 8, 1, "2.25", "0.00", "2.25", "Tram"),
        (2, "rider2", 2023, 7, 1, "2.75", "4.00", "2.75", "Tram"),
    ]


def test_mode_comparison_excludes_unused_modes_and_null_distances(spark, small_dir):
    assert values(reports.mode_comparison(spark, small_dir)) == [
        (1, "Tram", 4, "9.50", 2.375, 7 / 3, 2, "2024-08-04"),
        (2, "Metro", 3, "14.00", 14 / 3, 4.0, 2, "2024-08-31"),
    ]


def test_route_ranking_has_nulls_for_zero_length_and_unused_routes(spark, small_dir):
    ranked_routes = reports.route_optimization(spark, small_dir)
    assert values(
        ranked_routes,
        "route_id",
        "total_trips",
        "avg_trips_per_day",
        "revenue_per_mile",
        "usage_category",
    ) == [
        (2, 2, "0.07", 1 / 3, "Low Usage"),
        (1, 4, "0.01", 2.375, "Low Usage"),
        (3, 1, "1.00", None, "Low Usage"),
        (4, None, None, None, "Low Usage"),
    ]


def test_peak_usage_derives_weekday_from_service_date(spark, small_dir):
    assert values(
        reports.peak_usage(spark, small_dir, AS_OF),
        "hour_of_day",
        "day_of_week",
        "day_name",
    ) == [
        (7, 0, "Sunday"),
        (9, 1, "Monday"),
        (10, 6, "Saturday"),
        (12, 6, "Saturday"),
        (19, 4, "Thursday"),
    ]


def test_segmentation_keeps_riders_without_trips(spark, small_dir):
    profiles = reports.user_segmentation(spark, small_dir)
    assert values(
        profiles, "user_id", "total_trips", "total_spent", "modes_used", "active_months"
    ) == [
        (1, 4, "14.50", 2, 2),
        (2, 3, "9.00", 2, 3),
        (3, 1, "1.00", 0, 1),
        (4, 0, None, 0, 0),
    ]


def test_revenue_window_start_is_clamped_to_month_end(spark, small_dir):
    assert values(reports.revenue_trends(spark, small_dir, AS_OF)) == [
        ("2024-02-01", 1, "2.50", 2.5, 1, "2.00"),
        ("2024-08-01", 4, "13.00", 3.25, 2, "7.00"),
    ]


def test_trip_master_classifies_rush_hour_boundaries(spark, small_dir):
    master_df = reports.trip_master(spark, small_dir)
    assert sorted_values(
        master_df, "trip_id", "start_station", "day_type", "time_period"
    ) == [
        (1, "Quay", "Weekend", "Morning Rush"),
        (2, "Market", "Weekday", "Morning Rush"),
        (3, "Quay", "Weekend", "Off Peak"),
        (4, None, "Weekday", "Evening Rush"),
        (5, "Hill", "Weekday", "Off Peak"),
        (6, "Quay", "Weekday", "Off Peak"),
        (7, "Market", "Weekday", "Evening Rush"),
    ]


def test_kpi_summary_counts_routes_by_name(spark, small_dir):
    assert values(reports.kpi_summary(spark, small_dir)) == [
        (2, 7, "23.50", 23.5 / 7, 2, 2, "2023-07-31", "2024-08-31", "15.00", 3.0)
    ]


@pytest.mark.parametrize(
    ("filters", "trips"),
    [
        ({}, 7),
        ({"start": date(2024, 2, 29)}, 4),
        ({"end": date(2024, 2, 28)}, 3),
        ({"mode_names": ["Metro"]}, 3),
        ({"segments": ["Heavy User"]}, 0),
        ({"route_words": ["oo"]}, 5),
        ({"payment_methods": []}, 0),
    ],
)
def test_each_dashboard_filter_is_optional(spark, small_dir, filters, trips):
    tables = read_tables(spark, small_dir, TRIPS, USERS, ROUTES, MODES)
    assert values(compute_filtered_kpis(*tables, **filters), "total_trips") == [
        (trips,)
    ]


def test_user_dashboard_registers_parameterized_sql_function(spark, small_dir):
    assert values(user_dashboard(spark, small_dir, 1, AS_OF)) == [
        (1, 3, "12.00", "Loop", 4, "14.50")
    ]
    assert values(spark.sql("SELECT * FROM user_dashboard(3)")) == [
        (3, 1, "1.00", "Orphan", 1, "1.00")
    ]
    assert values(spark.sql("SELECT * FROM user_dashboard(2)")) == []


def test_tariff_is_capped_and_unknown_rate_defaults_to_cap(spark, small_dir):
    assert sorted_values(price_journeys(spark, small_dir))[:3] == [
        (1, "2.00", "2.10", "-0.10"),
        (2, "3.00", "15.00", "-12.00"),
        (3, "7.00", "5.50", "1.50"),
    ]
    assert sorted_values(journey_candidates(spark, small_dir)) == [
        (1, 1, 2, "2.00", "2.40"),
        (1, 2, 1, "2.00", "2.40"),
        (4, 2, 3, "15.00", "15.00"),
        (4, 3, 2, "15.00", "15.00"),
    ]


def test_lagged_mean_excludes_last_recorded_trip(spark, small_dir):
    assert sorted_values(lagged_trip_cost(spark, small_dir).filter("user_id = 1")) == [
        (1, 2024, 2, 1, "2.50", None),
        (1, 2024, 8, 3, "4.00", "2.50"),
    ]


def test_half_cents_round_away_from_zero(spark):
    fares = [(1, "2.00"), (1, "2.01"), (2, "-2.00"), (2, "-2.01")]
    trips = to_dataframe(
        spark,
        TRIPS,
        [
            make_trip(i, user_id=rider, fare_paid=fare)
            for i, (rider, fare) in enumerate(fares)
        ],
    )
    assert sorted_values(rider_month_totals(trips), "user_id", "avg_trip_cost") == [
        (1, "2.01"),
        (2, "-2.01"),
    ]


@pytest.mark.parametrize(
    ("band", "labels"),
    [
        (
            user_segment,
            {
                10: "Light",
                11: "Occasional",
                50: "Occasional",
                51: "Regular",
                100: "Regular",
                101: "Heavy",
            },
        ),
        (
            usage_category,
            {None: "Low", 500: "Low", 501: "Medium", 1000: "Medium", 1001: "High"},
        ),
    ],
)
def test_band_lower_bounds_are_exclusive(spark, band, labels):
    actual_labels = (
        spark.range(1)
        .select(*(band(F.lit(trip_count)) for trip_count in labels))
        .first()
    )
    assert [label.split()[0] for label in actual_labels] == list(labels.values())


@pytest.mark.parametrize("modes", [64, 65])
def test_journey_supports_any_number_of_modes(spark, modes):
    routes = to_dataframe(
        spark,
        ROUTES,
        [{"route_id": route, "mode_id": -route} for route in range(modes)],
    )
    trips = to_dataframe(
        spark, TRIPS, [make_trip(leg, route_id=leg // 2) for leg in range(200)]
    )
    assert values(sessionize_journeys(trips, routes), "legs", "modes_used") == [
        (200, modes)
    ]


def test_rolling_window_sizes_are_configurable(spark):
    activity = [
        (1, "2024-01-01"),
        (1, "2024-01-02"),
        (2, "2024-01-02"),
        (1, "2024-01-06"),
    ]
    trips = to_dataframe(
        spark,
        TRIPS,
        [make_trip(i, day, user_id=rider) for i, (rider, day) in enumerate(activity)],
    )
    daily_counts = sorted_values(
        count_active_riders(trips, spans=[2]), "trip_date", "riders_2d"
    )
    assert [rider_count for _, rider_count in daily_counts] == [1, 2, 2, 0, 0, 1]


@pytest.mark.parametrize(
    ("day", "months", "earlier"),
    [
        ("2024-08-31", 6, "2024-02-29"),
        ("2024-01-15", 1, "2023-12-15"),
        ("2024-02-29", 12, "2023-02-28"),
    ],
)
def test_months_before(day, months, earlier):
    assert months_before(date.fromisoformat(day), months) == date.fromisoformat(earlier)
