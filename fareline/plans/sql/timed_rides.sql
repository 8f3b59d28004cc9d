-- Trips between two stations that end after they start, with their duration in whole seconds.
SELECT *, (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS duration
FROM trips
WHERE start_station_id <> end_station_id AND end_time > start_time
