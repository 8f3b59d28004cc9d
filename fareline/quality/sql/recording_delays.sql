SELECT date_trunc('month', trip_date)::DATE AS month,
       if(created_at < trip_date, 0, date_diff('month', trip_date, created_at))::INT AS months_late,
       count(*) AS total_trips, sum(fare_paid)::DECIMAL(18, 2) AS total_revenue
FROM trips
GROUP BY 1, 2
