SELECT route_id, station_id, stop_order, (row_number() OVER along)::INT AS stop_number, station_name, latitude,
       longitude, lead(station_id) OVER along AS next_station_id
FROM route_stations LEFT JOIN stations USING (station_id)
WINDOW along AS (PARTITION BY route_id ORDER BY stop_order, station_id)
