SELECT trip_id, fare_paid,
       if(fare_per_mile IS NULL OR distance_miles IS NULL, 15, least(round(base_fare + fare_per_mile * miles, 2), 15))
           ::DECIMAL(18, 2) AS tariff_fare,
       (fare_paid - tariff_fare)::DECIMAL(18, 2) AS overpaid
FROM (
    SELECT *, greatest(least(coalesce(distance_traveled, distance_miles), distance_miles), 0) AS miles
    FROM ({plans/trips_with_modes})
)
