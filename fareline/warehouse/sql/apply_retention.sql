SELECT date_trunc('month', trip_date)::DATE AS month,
       count(*) FILTER (trip_date < '2023-08-24') AS trips_deleted,
       count(*) FILTER (trip_date >= '2023-08-24') AS trips_kept,
       count(DISTINCT user_id) FILTER (trip_date < '2023-08-01') AS summaries_deleted,
       count(DISTINCT user_id) FILTER (trip_date >= '2023-08-01') AS summaries_kept,
       count(*) FILTER (trip_date >= '2023-08-01') AS summary_trips
FROM trips
GROUP BY 1
