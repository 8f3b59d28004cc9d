SELECT route_id, total_trips, total_revenue
FROM ({warehouse/route_analytics})
