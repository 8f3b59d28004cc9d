SELECT route_id, start_station_id, end_station_id,
       if(hour(start_time) IN (7, 8, 9), 'Morning Rush',
          if(hour(start_time) IN (17, 18, 19), 'Evening Rush', 'Off Peak')) AS time_period,
       count(*) AS timed_trips, list_sort(list(duration))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(duration))[(9 * count(*) + 9) // 10] AS p90_seconds
FROM ({plans/timed_rides})
GROUP BY 1, 2, 3, 4
