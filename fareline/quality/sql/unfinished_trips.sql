SELECT route_id, count(*) AS total_trips, sum(fare_paid)::DECIMAL(18, 2) AS total_revenue,
       count(*) FILTER (trip_status = 'cancelled') AS cancelled_trips,
       count(*) FILTER (trip_status = 'in_progress') AS open_trips,
       sum(if(trip_status IN ('cancelled', 'in_progress'), fare_paid, 0))::DECIMAL(18, 2) AS unfinished_revenue,
       (cancelled_trips + open_trips) / total_trips AS unfinished_share
FROM trips
GROUP BY route_id
