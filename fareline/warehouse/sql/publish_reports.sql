WITH sizes (report, row_count, covered) AS (
    SELECT 'monthly_user_spending', count(*), sum(total_trips) FROM ({plans/monthly_user_spending})
    UNION ALL SELECT 'mode_comparison', count(*), sum(total_trips) FROM ({plans/mode_comparison})
    UNION ALL SELECT 'route_optimization', count(*), sum(total_trips) FROM ({plans/route_optimization})
    UNION ALL SELECT 'peak_usage', count(*), sum(trip_count) FROM ({plans/peak_usage})
    UNION ALL SELECT 'user_segmentation', count(*), sum(total_trips) FROM ({plans/user_segmentation})
    UNION ALL SELECT 'revenue_trends', count(*), sum(total_trips) FROM ({plans/revenue_trends})
    UNION ALL SELECT 'trip_master', count(*), count(*) FROM ({plans/trip_master})
    UNION ALL SELECT 'kpi_summary', count(*), sum(total_trips) FROM ({plans/kpi_summary})
)
SELECT report, unnest(['parquet', 'csv']) AS format, row_count, coalesce(covered, 0)::BIGINT AS trips_covered
FROM sizes
