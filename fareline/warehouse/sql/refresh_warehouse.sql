WITH recorded AS (FROM trips UNION ALL FROM ({warehouse/ingest_trips})),
held (table_name, row_count, total_trips, fares) AS (
    SELECT 'trips', count(*), count(*), sum(fare_paid) FROM recorded WHERE trip_date >= '2023-09-30'
    UNION ALL
    SELECT 'user_monthly_summaries', count(DISTINCT (user_id, date_trunc('month', trip_date))), count(*), sum(fare_paid)
    FROM recorded
    WHERE trip_date >= '2023-09-01'
    UNION ALL
    SELECT 'route_analytics', count(DISTINCT route_id), count(*), sum(fare_paid) FROM recorded
)
SELECT table_name, row_count, total_trips, coalesce(fares, 0)::DECIMAL(18, 2) AS total_fare
FROM held
