SELECT payment_method, count(*) AS total_trips, sum(fare_paid)::DECIMAL(18, 2) AS total_revenue,
       count(*) / sum(count(*)) OVER () AS trip_share
FROM trips
WHERE trip_date BETWEEN '2024-02-24' AND '2024-08-24'
GROUP BY payment_method
