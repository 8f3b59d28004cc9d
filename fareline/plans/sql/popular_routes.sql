SELECT trip_month AS month, mode_id,
       (row_number() OVER (PARTITION BY trip_month, mode_id ORDER BY count(*) DESC, route_id))::INT AS route_rank,
       route_id, route_name, count(*) AS total_trips, sum(fare_paid)::DECIMAL(18, 2) AS total_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY trip_month, mode_id) AS mode_share
FROM ({plans/trips_with_modes})
GROUP BY trip_month, mode_id, route_id, route_name
QUALIFY route_rank <= 10
