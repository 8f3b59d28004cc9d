WITH totals AS (
    SELECT count(*) AS total_trips, coalesce(sum(fare_paid), 0)::DECIMAL(18, 2) AS total_fare,
           count(DISTINCT (user_id, date_trunc('month', trip_date))) AS rider_months,
           count(DISTINCT route_id) AS ridden_routes
    FROM trips
)
SELECT 'trips' AS table_name, total_trips AS row_count, total_trips, total_fare FROM totals
UNION ALL SELECT 'user_monthly_summaries', rider_months, total_trips, total_fare FROM totals
UNION ALL SELECT 'route_analytics', ridden_routes, total_trips, total_fare FROM totals
UNION ALL SELECT 'transportation_modes', count(*), NULL, NULL FROM transportation_modes
UNION ALL SELECT 'stations', count(*), NULL, NULL FROM stations
UNION ALL SELECT 'routes', count(*), NULL, NULL FROM routes
UNION ALL SELECT 'route_stations', count(*), NULL, NULL FROM route_stations
UNION ALL SELECT 'users', count(*), NULL, NULL FROM users
