WITH calendar AS (
    SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS day FROM trips
)
SELECT day AS trip_date, count(*) FILTER (t.trip_date = day) AS total_trips,
       coalesce(sum(fare_paid) FILTER (t.trip_date = day), 0)::DECIMAL(18, 2) AS total_revenue,
       count(DISTINCT user_id) FILTER (t.trip_date = day) AS riders_1d,
       count(DISTINCT user_id) FILTER (t.trip_date > day - 7) AS riders_7d, count(DISTINCT user_id) AS riders_30d
FROM calendar LEFT JOIN trips t ON t.trip_date BETWEEN day - 29 AND day
GROUP BY day
