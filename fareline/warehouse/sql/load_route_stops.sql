WITH checked AS (
    SELECT *,
           CASE
               WHEN route_id IS NULL OR station_id IS NULL OR stop_order IS NULL THEN 'missing_value'
               WHEN route_id NOT IN (SELECT route_id FROM routes) THEN 'unknown_route'
               WHEN station_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_station'
               WHEN EXISTS (FROM route_stations s WHERE s.route_id = o.route_id AND s.station_id = o.station_id)
                   THEN 'duplicate'
           END AS fault
    FROM (SELECT DISTINCT * FROM stop_feed) o
)
SELECT * EXCLUDE (fault),
       coalesce(fault, if(feed_id = min(feed_id) OVER rivals, 'accepted', 'duplicate')) AS outcome
FROM checked
WINDOW rivals AS (PARTITION BY route_id, station_id, fault)
