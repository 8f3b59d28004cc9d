SELECT user_id, count(*) AS compared_trips, sum(fare_paid)::DECIMAL(18, 2) AS total_spent,
       count(*) FILTER (saving > 0) AS dearer_trips, sum(saving)::DECIMAL(18, 2) AS possible_saving
FROM ({plans/trips_with_modes}) JOIN ({plans/mode_savings}) USING (start_station_id, end_station_id, mode_id)
GROUP BY user_id
