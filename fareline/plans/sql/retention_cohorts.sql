WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', trip_date)::DATE AS month FROM trips
), followed AS (
    SELECT user_id, min(month) AS cohort_month,
           unnest(generate_series(min(month), (SELECT max(month) FROM active), INTERVAL 1 MONTH))::DATE AS later
    FROM active
    GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, later)::INT AS months_since, count(*) AS cohort_size,
       count(active.month) AS active_riders, active_riders / cohort_size AS retention_rate
FROM followed LEFT JOIN active ON active.user_id = followed.user_id AND active.month = later
GROUP BY 1, 2
