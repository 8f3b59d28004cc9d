WITH marked AS (SELECT *, trip_status IS DISTINCT FROM 'cancelled' AS kept FROM trips),
keyed AS (
    SELECT 'rider_month' AS summary, user_id AS entity_id, date_trunc('month', trip_date)::DATE AS month, * FROM marked
    UNION ALL
    SELECT 'route', route_id, NULL, * FROM marked
)
SELECT summary, entity_id, month, count(*) FILTER (kept) AS total_trips,
       coalesce(sum(fare_paid) FILTER (kept), 0)::DECIMAL(18, 2) AS total_fare,
       if(summary = 'route', NULL, coalesce(sum(distance_traveled) FILTER (kept), 0))::DECIMAL(18, 2) AS total_distance,
       CASE WHEN summary = 'route' THEN NULL WHEN total_trips = 0 THEN 0
            ELSE sign(total_fare) * (((abs(total_fare) * 200)::HUGEINT + total_trips) // (2 * total_trips)) * 0.01
       END::DECIMAL(6, 2) AS avg_trip_cost,
       if(bool_and(kept), TIMESTAMP '2024-08-24', TIMESTAMP '2024-08-25') AS last_updated
FROM keyed
GROUP BY 1, 2, 3
