-- 10 m wind speed where both components exist.
WITH clean AS (
    SELECT variable, level_type, level, valid_time, lat, lon, step_h, base_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, units, ingested_at
    FROM grid_values
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
)
SELECT u.valid_time, u.lat, u.lon, u.value AS u, v.value AS v, sqrt(u.value * u.value + v.value * v.value) AS speed
FROM clean u JOIN clean v ON u.valid_time = v.valid_time AND u.lat = v.lat AND u.lon = v.lon
WHERE u.variable = '10u' AND v.variable = '10v'
