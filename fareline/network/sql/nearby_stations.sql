WITH placed AS ({network/placed_stations})
SELECT a.station_id, b.station_id AS other_station_id,
       2 * 3958.8 * asin(sqrt(least(sin((a.phi - b.phi) / 2) ^ 2
           + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2, 1))) AS miles
FROM placed a JOIN placed b ON a.station_id < b.station_id
WHERE miles <= 0.25
