-- The headline figures of a relation named `chosen`, which has the columns of trips_with_modes.
SELECT count(DISTINCT user_id) AS total_users, count(*) AS total_trips, sum(fare_paid)::DECIMAL(18, 2) AS total_revenue,
       total_revenue / total_trips AS avg_fare, count(DISTINCT route_name) AS active_routes,
       count(DISTINCT mode_name) AS active_modes, min(trip_date) AS data_start_date, max(trip_date) AS data_end_date,
       sum(distance_traveled)::DECIMAL(18, 2) AS total_distance, avg(distance_traveled) AS avg_distance
FROM chosen
