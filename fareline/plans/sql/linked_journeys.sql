WITH ended AS (
    SELECT trips.*, mode_id, if(end_time >= start_time, end_time, start_time) AS over_at
    FROM trips LEFT JOIN routes USING (route_id)
), marked AS (
    SELECT *, row_number() OVER ridden AS leg,
           coalesce(start_time > lag(over_at) OVER ridden + INTERVAL 30 MINUTE, true) AS opens
    FROM ended
    WINDOW ridden AS (PARTITION BY user_id ORDER BY start_time, trip_id)
)
SELECT first(trip_id ORDER BY leg) AS journey_id, user_id, min(start_time) AS start_time,
       last(over_at ORDER BY leg) AS end_time, first(start_station_id ORDER BY leg) AS start_station_id,
       last(end_station_id ORDER BY leg) AS end_station_id, count(*) AS legs,
       sum(fare_paid)::DECIMAL(18, 2) AS total_fare, count(DISTINCT mode_id) AS modes_used
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY leg) AS journey FROM marked)
GROUP BY user_id, journey
