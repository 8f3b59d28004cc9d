WITH main_modes AS (
    SELECT user_id, trip_month, mode_name AS most_used_mode
    FROM ({plans/trips_with_modes})
    GROUP BY user_id, trip_month, mode_name
    QUALIFY row_number() OVER (PARTITION BY user_id, trip_month ORDER BY count(*) DESC, mode_name) = 1
)
SELECT totals.*, most_used_mode
FROM ({plans/rider_month_totals}) totals
LEFT JOIN main_modes ON main_modes.user_id = totals.user_id AND trip_month = make_date(year, month, 1)
