SELECT * EXCLUDE (feed_id)
FROM ({warehouse/valid_trip_messages}) ANTI JOIN trips USING (trip_id)
QUALIFY feed_id = min(feed_id) OVER (PARTITION BY trip_id)
