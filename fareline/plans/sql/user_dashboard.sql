SELECT *
FROM ({plans/all_user_dashboards})
WHERE user_id = (SELECT max(user_id) FROM trips WHERE strftime(trip_date, '%Y-%m') = '2024-08')
