-- Step differences of accumulated solar radiation per grid point.
WITH clean AS (
    SELECT variable, level_type, level, valid_time, lat, lon, step_h, base_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, units, ingested_at
    FROM grid_values
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
)
SELECT lat, lon, valid_time, value, diff FROM (
    SELECT lat, lon, valid_time, value,
           value - lag(value) OVER (PARTITION BY lat, lon ORDER BY valid_time) AS diff,
           row_number() OVER (PARTITION BY lat, lon ORDER BY valid_time) AS rn
    FROM clean WHERE variable = 'ssr'
) WHERE rn > 1
