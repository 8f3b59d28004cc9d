SELECT date_trunc('month', trip_date)::DATE AS month, count(*) AS total_trips,
       sum(fare_paid)::DECIMAL(18, 2) AS total_revenue, total_revenue / total_trips AS avg_fare,
       count(DISTINCT user_id) AS unique_users, sum(distance_traveled)::DECIMAL(18, 2) AS total_distance
FROM trips
WHERE trip_date >= '2024-02-24'
GROUP BY 1
ORDER BY 1
