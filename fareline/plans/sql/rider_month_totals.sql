-- The mean is rounded in whole cents, halves away from zero, because DuckDB divides decimals as doubles.
SELECT user_id, year(trip_date)::INT AS year, month(trip_date)::INT AS month, count(*) AS total_trips,
       sum(fare_paid)::DECIMAL(18, 2) AS total_spent,
       coalesce(sum(distance_traveled), 0)::DECIMAL(18, 2) AS total_distance,
       (sign(total_spent) * (((abs(total_spent) * 200)::HUGEINT + total_trips) // (2 * total_trips)) * 0.01)
           ::DECIMAL(6, 2) AS avg_trip_cost
FROM trips
GROUP BY 1, 2, 3
