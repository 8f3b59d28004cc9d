SELECT feed_id, (SELECT coalesce(max(route_id), 0) FROM routes) + row_number() OVER (ORDER BY feed_id) AS route_id,
       route_name, mode_id, start_location, end_location, round(distance_miles, 2)::DECIMAL(6, 2) AS distance_miles,
       estimated_duration_minutes, coalesce(status, if(list_contains(omitted, 'status'), 'active', NULL)) AS status
FROM (SELECT DISTINCT * FROM route_feed) offered
WHERE length(route_name) <= 100 AND length(start_location) <= 100 AND length(end_location) <= 100
  AND (mode_id IS NULL OR mode_id IN (SELECT mode_id FROM transportation_modes))
  AND (offered.status IS NULL OR offered.status IN ('active', 'maintenance', 'discontinued'))
  AND (offered.distance_miles IS NULL OR abs(offered.distance_miles) < 9999.995)
