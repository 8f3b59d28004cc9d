WITH messages AS (
    SELECT *, coalesce(omitted, []) AS left_out, count(trip_id) OVER (PARTITION BY trip_id) AS offers
    FROM (SELECT DISTINCT * FROM trip_feed)
), tested AS (
    SELECT feed_id, unnest([
        ('not_null', 'trip_id', trip_id IS NULL),
        ('not_null', 'user_id', user_id IS NULL),
        ('not_null', 'route_id', route_id IS NULL),
        ('not_null', 'fare_paid', fare_paid IS NULL),
        ('not_null', 'trip_date', trip_date IS NULL AND NOT list_contains(left_out, 'trip_date')),
        ('not_null', 'start_time', start_time IS NULL AND NOT list_contains(left_out, 'start_time')),
        ('domain', 'trip_status', trip_status NOT IN ('completed', 'cancelled', 'in_progress')),
        ('unique', 'trip_id', offers > 1 OR trip_id IN (SELECT trip_id FROM trips)),
        ('foreign_key', 'user_id', user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)),
        ('foreign_key', 'route_id', route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM routes)),
        ('foreign_key', 'start_station_id',
            start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM stations)),
        ('foreign_key', 'end_station_id',
            end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM stations)),
        ('bounds', 'payment_method', length(payment_method) > 20),
        ('bounds', 'trip_status', length(trip_status) > 20),
        ('bounds', 'fare_paid', abs(fare_paid) >= 9999.995),
        ('bounds', 'distance_traveled', abs(distance_traveled) >= 9999.995)
    ]) AS test
    FROM messages
)
SELECT feed_id, test[1] AS rule, test[2] AS column_name
FROM tested
WHERE test[3]
