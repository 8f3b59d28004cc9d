SELECT route_id, count(*) AS total_trips, sum(fare_paid)::DECIMAL(18, 2) AS total_revenue
FROM (FROM ({warehouse/valid_trip_messages}) QUALIFY feed_id = min(feed_id) OVER (PARTITION BY trip_id))
GROUP BY route_id
