WITH mornings AS (
    FROM trips WHERE start_station_id <> end_station_id AND isodow(trip_date) <= 5 AND hour(start_time) IN (7, 8, 9)
), usual AS (
    SELECT user_id, (sum(count(*)) OVER (PARTITION BY user_id))::BIGINT AS morning_trips, start_station_id,
           end_station_id
    FROM mornings
    GROUP BY user_id, start_station_id, end_station_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, start_station_id, end_station_id) = 1
), commutes AS (
    SELECT usual.*, trip_date, min(start_time) AS left_at
    FROM usual JOIN mornings USING (user_id, start_station_id, end_station_id)
    GROUP BY ALL
)
SELECT c.user_id, morning_trips, c.start_station_id, c.end_station_id, count(DISTINCT c.trip_date) AS commute_days,
       count(DISTINCT back.trip_date) AS return_days
FROM commutes c
LEFT JOIN trips back
    ON back.user_id = c.user_id AND back.trip_date = c.trip_date AND back.start_time > left_at
    AND back.start_station_id = c.end_station_id AND back.end_station_id = c.start_station_id
GROUP BY ALL
