-- The messages of the trip feed that break no rule, uniqueness aside, completed and rounded.
SELECT DISTINCT feed_id, trip_id, user_id, route_id, start_station_id, end_station_id,
       coalesce(trip_date, received_at::DATE) AS trip_date, coalesce(start_time, received_at) AS start_time, end_time,
       TRY_CAST(round(fare_paid, 2) AS DECIMAL(6, 2)) AS fare_paid,
       coalesce(payment_method, if(list_contains(omitted, 'payment_method'), 'card', NULL)) AS payment_method,
       coalesce(trip_status, if(list_contains(omitted, 'trip_status'), 'completed', NULL)) AS trip_status,
       TRY_CAST(round(distance_traveled, 2) AS DECIMAL(6, 2)) AS distance_traveled, received_at AS created_at
FROM trip_feed
WHERE feed_id NOT IN (SELECT feed_id FROM ({quality/trip_feed_violations}) WHERE rule <> 'unique')
