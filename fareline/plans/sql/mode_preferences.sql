SELECT user_id, mode_id, mode_name, count(*) AS total_trips, sum(fare_paid)::DECIMAL(18, 2) AS total_spent,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS trip_share,
       (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, mode_name, mode_id))::INT AS preference_rank
FROM ({plans/trips_with_modes})
GROUP BY user_id, mode_id, mode_name
