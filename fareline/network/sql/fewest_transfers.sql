WITH links AS (
    SELECT DISTINCT a.route_id AS src, b.route_id AS dst, 1 AS step
    FROM route_stations a JOIN route_stations b USING (station_id)
), origins AS (SELECT DISTINCT src AS origin FROM links)
SELECT origin AS from_route_id, node AS to_route_id, hops AS transfers
FROM ({network/best_paths})
