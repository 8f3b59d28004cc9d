SELECT mode_id, mode_name, count(*) AS total_trips, sum(fare_paid)::DECIMAL(18, 2) AS total_revenue,
       avg(fare_paid) AS avg_fare, avg(distance_traveled) AS avg_distance, count(DISTINCT user_id) AS unique_users,
       max(trip_date) AS last_trip_date
FROM ({plans/trips_with_modes})
GROUP BY ALL
ORDER BY total_trips DESC, mode_id
