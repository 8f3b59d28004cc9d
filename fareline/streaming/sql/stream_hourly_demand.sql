SELECT date_trunc('hour', start_time) AS window_start, mode_id, count(*) AS boardings,
       sum(fare_paid)::DECIMAL(18, 2) AS total_revenue
FROM trips JOIN routes USING (route_id)
WHERE mode_id IS NOT NULL
GROUP BY ALL
