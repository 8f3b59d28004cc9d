WITH points AS (
    SELECT *, row_number() OVER along AS place,
           sin((phi - lag(phi) OVER along) / 2) ^ 2
               + cos(phi) * cos(lag(phi) OVER along) * sin((lam - lag(lam) OVER along) / 2) ^ 2 AS haversine
    FROM route_stations JOIN ({network/placed_stations}) USING (station_id)
    WINDOW along AS (PARTITION BY route_id ORDER BY stop_order, station_id)
), lines AS (
    SELECT route_id, list(station_id ORDER BY place) AS ids, list(latitude ORDER BY place) AS lats,
           list(longitude ORDER BY place) AS lons,
           sum(2 * 3958.8 * asin(sqrt(least(coalesce(haversine, 0), 1)))) AS miles
    FROM points
    GROUP BY route_id
)
SELECT route_id, route_name, coalesce(ids, []) AS station_ids, coalesce(lats, []) AS latitudes,
       coalesce(lons, []) AS longitudes, coalesce(miles, 0) AS mapped_miles,
       (SELECT count(*) FROM trips WHERE trips.route_id = routes.route_id) AS total_trips
FROM routes LEFT JOIN lines USING (route_id)
