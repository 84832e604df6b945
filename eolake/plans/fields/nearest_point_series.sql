-- 2 m temperature series at the grid point nearest to (-10, 20), axes chosen separately.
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
p AS (
    SELECT (SELECT lat FROM t ORDER BY abs(lat + 10.0), lat LIMIT 1) AS lat,
           (SELECT lon FROM t ORDER BY abs(lon - 20.0), lon LIMIT 1) AS lon
)
SELECT t.valid_time, t.lat, t.lon, t.value FROM t JOIN p ON t.lat = p.lat AND t.lon = p.lon
