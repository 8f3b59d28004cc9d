SELECT month, mode_id, n AS total_trips, fares[1] AS min_fare, fares[(n + 1) // 2] AS p50_fare,
       fares[(9 * n + 9) // 10] AS p90_fare, fares[(99 * n + 99) // 100] AS p99_fare, fares[n] AS max_fare
FROM (
    SELECT trip_month AS month, mode_id, count(*) AS n, list_sort(list(fare_paid)) AS fares
    FROM ({plans/trips_with_modes})
    GROUP BY ALL
)
