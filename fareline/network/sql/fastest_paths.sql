WITH links AS (
    SELECT start_station_id AS src, end_station_id AS dst, list_sort(list(duration))[(count(*) + 1) // 2] AS step
    FROM ({plans/timed_rides})
    WHERE duration >= 1
    GROUP BY 1, 2
), origins AS (SELECT station_id AS origin FROM route_stations GROUP BY 1 HAVING count(*) >= 5)
SELECT origin AS hub_station_id, node AS station_id, cost AS total_seconds, hops AS rides,
       previous AS previous_station_id
FROM ({network/best_paths})
