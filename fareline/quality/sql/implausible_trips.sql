WITH served AS (SELECT route_id, list(station_id) AS stops FROM route_stations GROUP BY route_id)
SELECT *
FROM (
    SELECT trip_id, unnest([
        if(fare_paid < base_fare, 'below_base_fare', NULL),
        if(fare_paid > 15, 'above_fare_cap', NULL),
        if(start_station_id = end_station_id, 'same_station', NULL),
        if(end_time < start_time, 'ends_before_start', NULL),
        if(abs(trip_date - start_time::DATE) > 1, 'date_mismatch', NULL),
        if(trip_date > '2024-08-24', 'future_date', NULL),
        if(NOT list_contains(stops, start_station_id) OR NOT list_contains(stops, end_station_id), 'off_route', NULL)
    ]) AS issue
    FROM trips
    LEFT JOIN routes USING (route_id) LEFT JOIN transportation_modes USING (mode_id) LEFT JOIN served USING (route_id)
)
WHERE issue IS NOT NULL
