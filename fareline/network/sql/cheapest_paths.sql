WITH links AS (
    SELECT start_station_id AS src, end_station_id AS dst,
           list_sort(list(fare_paid))[(count(*) + 1) // 2] AS direct_fare, (direct_fare * 100)::BIGINT AS step
    FROM trips
    WHERE start_station_id <> end_station_id AND fare_paid > 0
    GROUP BY 1, 2
), origins AS (SELECT DISTINCT src AS origin FROM links)
SELECT src AS start_station_id, dst AS end_station_id, direct_fare, (cost * 0.01)::DECIMAL(6, 2) AS cheapest_fare,
       hops AS rides, (direct_fare - cheapest_fare)::DECIMAL(6, 2) AS saving
FROM links JOIN ({network/best_paths}) ON origin = src AND node = dst
