SELECT hour(start_time)::INT AS hour_of_day, dayofweek(trip_date)::INT AS day_of_week, count(*) AS trip_count,
       avg(fare_paid) AS avg_fare, sum(fare_paid)::DECIMAL(18, 2) AS total_revenue, dayname(trip_date) AS day_name
FROM trips
WHERE trip_date >= '2024-02-24'
GROUP BY ALL
ORDER BY trip_count DESC, hour_of_day, day_of_week
