-- Stations with a real position, also in radians.
SELECT *, radians(latitude) AS phi, radians(longitude) AS lam
FROM stations
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
