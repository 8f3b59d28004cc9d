WITH consecutive AS (
    SELECT *, lag(route_id) OVER ridden AS from_route_id, lag(end_station_id) OVER ridden AS station_id,
           epoch_us(start_time) - epoch_us(lag(end_time) OVER ridden) AS wait
    FROM trips
    WINDOW ridden AS (PARTITION BY user_id ORDER BY start_time, trip_id)
)
SELECT station_id, from_route_id, route_id AS to_route_id, count(*) AS transfers,
       count(DISTINCT user_id) AS unique_users, avg(wait) / 1000000 AS avg_wait_seconds
FROM consecutive
WHERE route_id <> from_route_id AND start_station_id = station_id AND wait BETWEEN 0 AND 1800000000
GROUP BY ALL
