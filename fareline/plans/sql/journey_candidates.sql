WITH tariffs AS (
    SELECT route_id, base_fare, round(base_fare + fare_per_mile * distance_miles, 2) AS full_fare
    FROM routes JOIN transportation_modes USING (mode_id)
)
SELECT route_id, a.station_id AS start_station_id, b.station_id AS end_station_id,
       if(full_fare IS NULL, 15, least(base_fare, 15))::DECIMAL(18, 2) AS min_fare,
       if(full_fare IS NULL, 15, least(full_fare, 15))::DECIMAL(18, 2) AS max_fare
FROM tariffs JOIN route_stations a USING (route_id) JOIN route_stations b USING (route_id)
WHERE a.station_id <> b.station_id
