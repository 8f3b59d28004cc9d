WITH placed AS ({network/placed_stations}),
chained AS (
    SELECT *, CASE WHEN lead(trip_id) OVER in_order IS NOT NULL THEN lead(start_station_id) OVER in_order
                   WHEN row_number() OVER in_order > 1 THEN first_value(start_station_id) OVER in_order
              END AS next_boarding_id
    FROM trips
    WINDOW in_order AS (PARTITION BY user_id, trip_date ORDER BY start_time, trip_id)
), walks AS (
    SELECT trip_id, s.station_id AS inferred_station_id, s.station_id <> next_boarding_id AS elsewhere,
           if(elsewhere, 2 * 3958.8 * asin(sqrt(least(sin((a.phi - b.phi) / 2) ^ 2
               + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2, 1))), 0) AS walk_miles
    FROM chained JOIN route_stations s USING (route_id)
    LEFT JOIN placed a ON a.station_id = s.station_id
    LEFT JOIN placed b ON b.station_id = next_boarding_id
    WHERE next_boarding_id IS NOT NULL AND s.station_id IS DISTINCT FROM start_station_id
), nearest AS (
    FROM walks WHERE walk_miles <= 0.25
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY elsewhere, round(walk_miles, 10), inferred_station_id) = 1
)
SELECT trip_id, next_boarding_id, inferred_station_id, walk_miles,
       coalesce(end_station_id, inferred_station_id) AS end_station_id
FROM chained LEFT JOIN nearest USING (trip_id)
