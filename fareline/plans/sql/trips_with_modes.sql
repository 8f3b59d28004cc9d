-- Trips whose route and mode are known, with the columns of both.
SELECT *, date_trunc('month', trip_date)::DATE AS trip_month
FROM trips JOIN routes USING (route_id) JOIN transportation_modes USING (mode_id)
