WITH monthly AS (
    SELECT user_id, make_date(year, month, 1) AS month, total_trips AS rides, total_spent AS spent
    FROM ({plans/rider_month_totals})
), calendar AS (
    SELECT user_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM monthly
    GROUP BY user_id
), series AS (
    SELECT user_id, month, coalesce(rides, 0) AS total_trips, coalesce(spent, 0)::DECIMAL(18, 2) AS total_spent
    FROM calendar LEFT JOIN monthly USING (user_id, month)
)
SELECT *, (total_spent - lag(total_spent) OVER so_far)::DECIMAL(18, 2) AS spent_change,
       (sum(total_spent) OVER so_far)::DECIMAL(18, 2) AS spent_to_date
FROM series
WINDOW so_far AS (PARTITION BY user_id ORDER BY month)
