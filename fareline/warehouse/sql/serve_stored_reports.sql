WITH kept AS (FROM trips WHERE trip_date >= '2023-08-24'),
rider_months AS (
    SELECT user_id, date_trunc('month', trip_date)::DATE AS month, count(*) AS total_trips,
           sum(fare_paid)::DECIMAL(18, 2) AS total_fare
    FROM trips WHERE trip_date >= '2023-08-01' GROUP BY 1, 2
), route_totals AS (
    SELECT route_id, count(*) AS total_trips, sum(fare_paid)::DECIMAL(18, 2) AS total_fare FROM trips GROUP BY 1
), lifetimes AS (
    SELECT user_id, count(*) AS lifetime_trips, sum(fare_paid)::DECIMAL(18, 2) AS lifetime_fare FROM kept GROUP BY 1
), favorites AS (
    SELECT user_id, route_name FROM kept JOIN routes USING (route_id) GROUP BY user_id, route_id, route_name
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, route_id) = 1
)
SELECT 'all_user_dashboards' AS report, user_id AS entity_id, month, route_name AS name, total_trips, total_fare,
       lifetime_trips, lifetime_fare
FROM rider_months JOIN favorites USING (user_id) JOIN lifetimes USING (user_id) WHERE month = '2024-08-01'
UNION ALL
SELECT 'monthly_user_spending', user_id, month, username, total_trips, total_fare, NULL, NULL
FROM rider_months JOIN users USING (user_id)
UNION ALL
SELECT 'route_optimization', route_id, NULL, route_name, total_trips, total_fare, NULL, NULL
FROM routes JOIN transportation_modes USING (mode_id) LEFT JOIN route_totals USING (route_id)
