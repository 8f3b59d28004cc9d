WITH riders AS (
    SELECT list(DISTINCT date_trunc('month', trip_date)::DATE) AS ridden FROM trips GROUP BY user_id
), calendar AS (
    SELECT generate_series(date_trunc('month', min(trip_date)), max(trip_date), INTERVAL 1 MONTH) FROM trips
), states AS (
    SELECT month, list_contains(ridden, month) AS now,
           list_contains(ridden, (month - INTERVAL 1 MONTH)::DATE) AS before,
           list_min(ridden) = month AS is_first
    FROM (SELECT ridden, unnest((FROM calendar))::DATE AS month FROM riders)
)
SELECT month, count(*) FILTER (now) AS active_riders, count(*) FILTER (is_first) AS new_riders,
       count(*) FILTER (now AND before) AS retained_riders,
       active_riders - new_riders - retained_riders AS returning_riders,
       count(*) FILTER (before AND NOT now) AS lapsed_riders,
       retained_riders / nullif(count(*) FILTER (before), 0) AS retention_rate
FROM states
GROUP BY month
