SELECT user_id, year(trip_date)::INT AS year, month(trip_date)::INT AS month, count(*) AS total_trips,
       sum(fare_paid)::DECIMAL(18, 2) AS total_spent,
       coalesce(sum(distance_traveled), 0)::DECIMAL(18, 2) AS total_distance
FROM (FROM trips UNION ALL FROM ({warehouse/ingest_trips}))
GROUP BY 1, 2, 3
