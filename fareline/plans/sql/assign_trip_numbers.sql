SELECT trip_id, 999999 + row_number() OVER (ORDER BY trip_date, start_time, trip_id) AS trip_number
FROM trips
