WITH earlier AS (
    SELECT user_id, year(trip_date) AS year, month(trip_date) AS month, count(*) AS n, sum(fare_paid) AS spent
    FROM (FROM trips QUALIFY trip_id < max(trip_id) OVER (PARTITION BY user_id, date_trunc('month', trip_date)))
    GROUP BY ALL
)
SELECT user_id, totals.year, totals.month, total_trips, avg_trip_cost,
       (sign(spent) * (((abs(spent) * 200)::HUGEINT + n) // (2 * n)) * 0.01)::DECIMAL(6, 2) AS lagged_avg_trip_cost
FROM ({plans/rider_month_totals}) totals LEFT JOIN earlier USING (user_id, year, month)
