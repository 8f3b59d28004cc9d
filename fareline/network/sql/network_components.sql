WITH RECURSIVE served AS (FROM route_stations SEMI JOIN stations USING (station_id)),
links AS (SELECT DISTINCT a.station_id AS here, b.station_id AS there FROM served a JOIN served b USING (route_id)),
reached (station_id, here) AS (
    SELECT station_id, station_id FROM stations
    UNION
    SELECT station_id, there FROM reached JOIN links USING (here)
)
SELECT station_id, min(here) AS network_id, count(*) AS network_stations
FROM reached
GROUP BY station_id
