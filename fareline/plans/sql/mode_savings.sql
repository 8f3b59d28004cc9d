WITH means AS (
    SELECT start_station_id, end_station_id, mode_id, mode_name, count(*) AS total_trips,
           (sign(sum(fare_paid)) * (((abs(sum(fare_paid)) * 200)::HUGEINT + count(*)) // (2 * count(*))) * 0.01)
               ::DECIMAL(6, 2) AS avg_fare
    FROM ({plans/trips_with_modes})
    WHERE start_station_id <> end_station_id
    GROUP BY ALL
)
SELECT *, min(avg_fare) OVER (PARTITION BY start_station_id, end_station_id) AS cheapest_avg_fare,
       (avg_fare - cheapest_avg_fare)::DECIMAL(18, 2) AS saving
FROM means
