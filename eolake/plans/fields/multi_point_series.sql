-- 2 m temperature series at the nearest grid point of each point-series location.
WITH clean AS (
    SELECT variable, level_type, level, valid_time, lat, lon, step_h, base_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, units, ingested_at
    FROM grid_values
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
),
t AS (SELECT * FROM clean WHERE variable = '2t'),
lats AS (SELECT DISTINCT lat FROM t),
lons AS (SELECT DISTINCT lon FROM t),
pts AS (SELECT DISTINCT lower(trim(location)) AS location, lat AS point_lat, lon AS point_lon FROM point_series),
inside AS (
    SELECT * FROM pts
    WHERE point_lat BETWEEN (SELECT min(lat) FROM lats) AND (SELECT max(lat) FROM lats)
      AND point_lon BETWEEN (SELECT min(lon) FROM lons) AND (SELECT max(lon) FROM lons)
),
chosen AS (
    SELECT location, point_lat, point_lon,
           (SELECT lat FROM lats ORDER BY abs(lat - point_lat), lat LIMIT 1) AS grid_lat,
           (SELECT lon FROM lons ORDER BY abs(lon - point_lon), lon LIMIT 1) AS grid_lon
    FROM inside
)
SELECT c.location, c.point_lat, c.point_lon, t.valid_time, c.grid_lat, c.grid_lon, t.value
FROM chosen c JOIN t ON t.lat = c.grid_lat AND t.lon = c.grid_lon
