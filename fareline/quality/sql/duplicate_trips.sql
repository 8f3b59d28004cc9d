SELECT trip_id, user_id, previous_trip_id, gap // 1000000 AS gap_seconds, fare_paid
FROM (
    SELECT *, lag(trip_id) OVER taps AS previous_trip_id,
           epoch_us(start_time) - epoch_us(lag(start_time) OVER taps) AS gap
    FROM trips
    WINDOW taps AS (PARTITION BY user_id, route_id, start_station_id ORDER BY start_time, trip_id)
)
WHERE gap <= 120000000
