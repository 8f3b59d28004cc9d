SELECT *, riders / sum(riders) OVER () AS rider_share,
       total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share
FROM (
    SELECT user_segment, count(*) AS riders, sum(total_trips)::BIGINT AS total_trips,
           coalesce(sum(total_spent), 0)::DECIMAL(18, 2) AS total_revenue
    FROM ({plans/user_segmentation})
    GROUP BY user_segment
)
