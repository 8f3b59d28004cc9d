WITH peaks AS (
    SELECT route_id, hour(start_time)::INT AS peak_usage_hour
    FROM trips
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY count(*) DESC, peak_usage_hour) = 1
), totals AS (
    SELECT route_id, count(*) AS total_trips, sum(fare_paid)::DECIMAL(18, 2) AS total_revenue,
           max(trip_date) - min(trip_date) + 1 AS span
    FROM trips
    GROUP BY route_id
)
SELECT route_id, total_trips, total_revenue,
       (((200 * total_trips + span) // (2 * span)) * 0.01)::DECIMAL(18, 2) AS avg_trips_per_day, peak_usage_hour
FROM totals JOIN peaks USING (route_id)
