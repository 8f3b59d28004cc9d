WITH stops AS ({network/route_itineraries}),
links AS (
    SELECT route_id, a.station_id AS from_station_id, b.station_id AS to_station_id, a.stop_number AS here,
           b.stop_number AS there
    FROM stops a JOIN stops b USING (route_id)
    WHERE abs(a.stop_number - b.stop_number) = 1
), rides AS (
    SELECT t.route_id, hour(start_time) IN (7, 8, 9, 17, 18, 19) AS in_rush, a.stop_number AS boards,
           b.stop_number AS leaves
    FROM trips t
    JOIN stops a ON a.route_id = t.route_id AND a.station_id = start_station_id
    JOIN stops b ON b.route_id = t.route_id AND b.station_id = end_station_id
)
SELECT links.route_id, from_station_id, to_station_id, count(boards) AS passengers,
       count(*) FILTER (in_rush) AS rush_passengers
FROM links
LEFT JOIN rides ON rides.route_id = links.route_id
    AND if(here < there, boards <= here AND leaves >= there, boards >= here AND leaves <= there)
GROUP BY ALL
