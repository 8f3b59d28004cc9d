SELECT route_id, route_name, mode_name, total_trips, total_revenue, avg_trips_per_day, distance_miles,
       total_revenue / total_trips AS avg_revenue_per_trip,
       if(distance_miles = 0, NULL, total_revenue / distance_miles) AS revenue_per_mile,
       if(total_trips > 1000, 'High Usage', if(total_trips > 500, 'Medium Usage', 'Low Usage')) AS usage_category
FROM routes JOIN transportation_modes USING (mode_id) LEFT JOIN ({warehouse/route_analytics}) USING (route_id)
ORDER BY total_revenue DESC NULLS LAST, route_id
