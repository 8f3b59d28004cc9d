WITH flows AS (
    SELECT start_station_id, end_station_id, count(*) AS total_trips, count(DISTINCT user_id) AS unique_users,
           sum(fare_paid)::DECIMAL(18, 2) AS total_revenue
    FROM trips
    WHERE start_station_id <> end_station_id
    GROUP BY ALL
)
SELECT f.*, coalesce(back.total_trips, 0) AS reverse_trips,
       f.total_trips / sum(f.total_trips) OVER (PARTITION BY f.start_station_id) AS origin_share
FROM flows f
LEFT JOIN flows back ON back.start_station_id = f.end_station_id AND back.end_station_id = f.start_station_id
