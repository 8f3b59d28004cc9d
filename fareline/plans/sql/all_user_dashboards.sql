WITH favorites AS (
    SELECT user_id, route_name AS favorite_route
    FROM trips JOIN routes USING (route_id)
    GROUP BY user_id, route_id, route_name
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, route_id) = 1
)
SELECT user_id, count(*) FILTER (this_month) AS current_month_trips,
       (sum(fare_paid) FILTER (this_month))::DECIMAL(18, 2) AS current_month_spending, favorite_route,
       count(*) AS total_lifetime_trips, sum(fare_paid)::DECIMAL(18, 2) AS total_lifetime_spending
FROM (SELECT *, strftime(trip_date, '%Y-%m') = '2024-08' AS this_month FROM trips) JOIN favorites USING (user_id)
GROUP BY user_id, favorite_route
HAVING bool_or(this_month)
