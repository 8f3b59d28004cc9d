-- Reachability is worked out once with every route running, under a null `closed`, and once without each route.
WITH RECURSIVE links AS (
    SELECT route_id, a.station_id AS here, b.station_id AS there
    FROM route_stations a JOIN route_stations b USING (route_id)
), reached (closed, origin, here) AS (
    SELECT DISTINCT closed, station_id, station_id
    FROM route_stations, (SELECT route_id AS closed FROM route_stations UNION SELECT NULL)
    UNION
    SELECT closed, origin, there FROM reached JOIN links USING (here) WHERE route_id IS DISTINCT FROM closed
), rides AS (
    SELECT trips.* EXCLUDE (route_id),
           (SELECT list(route_id) FROM links WHERE here = start_station_id AND there = end_station_id) AS direct
    FROM trips SEMI JOIN reached ON closed IS NULL AND origin = start_station_id AND here = end_station_id
    WHERE start_station_id <> end_station_id
), lines AS (
    SELECT route_id, count(*) AS stops, count(*) FILTER (routes = 1) AS stranded_stations
    FROM (SELECT route_id, count(*) OVER (PARTITION BY station_id) AS routes FROM route_stations)
    GROUP BY route_id
), outcomes AS (
    SELECT lines.*, user_id, fare_paid, trip_id IS NOT NULL AND here IS NULL AS cut,
           here IS NOT NULL AND direct = [route_id] AS diverted
    FROM lines LEFT JOIN rides ON true
    LEFT JOIN reached ON closed = route_id AND origin = start_station_id AND here = end_station_id
)
SELECT route_id, stops, stranded_stations, count(*) FILTER (cut) AS cut_trips,
       count(DISTINCT user_id) FILTER (cut) AS cut_riders,
       coalesce(sum(fare_paid) FILTER (cut), 0)::DECIMAL(18, 2) AS cut_revenue,
       count(*) FILTER (diverted) AS diverted_trips
FROM outcomes
GROUP BY ALL
