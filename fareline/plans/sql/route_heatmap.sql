WITH recent AS (
    SELECT *, if(isodow(trip_date) > 5, 'Weekend', 'Weekday') AS day_type, hour(start_time) AS hour_of_day
    FROM trips
    WHERE trip_date >= '2024-02-24'
), cells AS (
    SELECT *, unnest(range(24))::INT AS hour_of_day
    FROM (SELECT DISTINCT route_id, unnest(['Weekday', 'Weekend']) AS day_type FROM recent)
)
SELECT cells.*, count(trip_id) AS trip_count, coalesce(sum(fare_paid), 0)::DECIMAL(18, 2) AS total_revenue,
       count(trip_id) / sum(count(trip_id)) OVER (PARTITION BY cells.route_id) AS route_share
FROM cells LEFT JOIN recent USING (route_id, day_type, hour_of_day)
GROUP BY 1, 2, 3
