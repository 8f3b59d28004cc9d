SELECT user_id, username, year, month, total_trips, total_spent, total_distance, avg_trip_cost, most_used_mode
FROM ({warehouse/monthly_summaries}) JOIN users USING (user_id)
ORDER BY year DESC, month DESC, total_spent DESC, user_id
