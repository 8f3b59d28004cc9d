WITH starts (start_station_id, start_station, start_city) AS (SELECT station_id, station_name, city FROM stations),
     ends (end_station_id, end_station, end_city) AS (FROM starts)
SELECT trip_id, user_id, username, preferred_payment_method, route_name, mode_name AS transportation_mode,
       start_station, end_station, start_city, end_city, trip_date, year(trip_date)::INT AS year,
       month(trip_date)::INT AS month, dayofweek(trip_date)::INT AS day_of_week, hour(start_time)::INT AS hour,
       fare_paid, distance_traveled, payment_method, distance_miles AS route_distance, estimated_duration_minutes,
       if(isodow(trip_date) > 5, 'Weekend', 'Weekday') AS day_type,
       if(hour IN (7, 8, 9), 'Morning Rush', if(hour IN (17, 18, 19), 'Evening Rush', 'Off Peak')) AS time_period
FROM ({plans/trips_with_modes})
JOIN users USING (user_id) LEFT JOIN starts USING (start_station_id) LEFT JOIN ends USING (end_station_id)
