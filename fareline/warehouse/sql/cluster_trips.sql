SELECT date_trunc('month', trip_date)::DATE AS trip_month, count(*) AS total_trips,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT route_id) AS unique_routes,
       sum(fare_paid)::DECIMAL(18, 2) AS total_revenue, max(created_at) AS last_created_at
FROM trips
GROUP BY 1
