SELECT grouping(trip_month, mode_name, user_segment, payment_method)::INT AS rolled_up, trip_month AS month, mode_name,
       user_segment, payment_method, count(*) AS total_trips, sum(fare_paid)::DECIMAL(18, 2) AS total_revenue,
       count(DISTINCT user_id) AS unique_users
FROM ({plans/trips_with_modes}) JOIN ({plans/user_segmentation}) USING (user_id)
GROUP BY CUBE (trip_month, mode_name, user_segment, payment_method)
-- Only combinations that occur have a row, so no trips give no grand total either.
HAVING count(*) > 0
