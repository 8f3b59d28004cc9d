WITH matched AS (
    SELECT DISTINCT feed_id,
           regexp_extract(',' || payload, '^' || repeat(',("(?:[^"]|"")*"|[^",\r\n]*)', 7) || '(?:\r?\n)?$',
                          ['station_name', 'lat', 'lon', 'address', 'city', 'state', 'zip_code']) AS fields
    FROM station_feed
), texts AS (
    SELECT feed_id, nullif(replace(regexp_replace(COLUMNS(* EXCLUDE feed_id), '^"|"$', '', 'g'), '""', '"'), '')
    FROM (SELECT feed_id, unnest(fields) FROM matched)
), typed AS (
    SELECT *, TRY_CAST(lat AS DECIMAL(10, 8)) AS latitude, TRY_CAST(lon AS DECIMAL(11, 8)) AS longitude FROM texts
)
SELECT feed_id,
       (SELECT coalesce(max(station_id), 0) FROM stations) + row_number() OVER (ORDER BY feed_id) AS station_id,
       station_name, latitude, longitude, address, city, state, zip_code
FROM typed
WHERE length(station_name) <= 100 AND coalesce(length(city), 0) <= 50 AND coalesce(length(state), 0) <= 20
  AND coalesce(length(zip_code), 0) <= 10
  AND (lat IS NULL OR regexp_full_match(lat, '[+-]?[0-9.]+') AND abs(latitude::DOUBLE) < 100)
  AND (lon IS NULL OR regexp_full_match(lon, '[+-]?[0-9.]+') AND abs(longitude::DOUBLE) < 1000)
