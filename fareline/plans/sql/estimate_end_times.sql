SELECT trip_id, coalesce(trips.end_time, start_time + to_minutes(estimated_duration_minutes)) AS end_time,
       if(trips.end_time IS NOT NULL, 'recorded', if(estimated_duration_minutes IS NULL, 'unknown', 'estimated'))
           AS end_source
FROM trips LEFT JOIN routes USING (route_id)
