WITH ridden AS (
    SELECT user_id, count(*) AS rides, sum(fare_paid) AS spent, count(DISTINCT mode_id) AS modes,
           count(DISTINCT strftime(trip_date, '%Y-%m')) AS months
    FROM trips LEFT JOIN routes USING (route_id)
    GROUP BY user_id
)
SELECT user_id, username, preferred_payment_method, coalesce(rides, 0) AS total_trips,
       spent::DECIMAL(18, 2) AS total_spent, spent / rides AS avg_trip_cost, coalesce(modes, 0) AS modes_used,
       coalesce(months, 0) AS active_months,
       if(rides > 100, 'Heavy User', if(rides > 50, 'Regular User', if(rides > 10, 'Occasional User', 'Light User')))
           AS user_segment
FROM users LEFT JOIN ridden USING (user_id)
ORDER BY total_trips DESC, user_id
