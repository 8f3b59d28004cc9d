SELECT station_id, station_name, latitude, longitude, count(trip_id) AS boardings,
       coalesce(sum(fare_paid), 0)::DECIMAL(18, 2) AS total_revenue
FROM stations LEFT JOIN trips ON start_station_id = station_id
WHERE latitude BETWEEN 0 AND 40.02 AND longitude BETWEEN -100 AND 100
GROUP BY ALL
