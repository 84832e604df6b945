-- Display units: K to degC, Pa to hPa, metres of depth to mm.
WITH clean AS (
    SELECT variable, level_type, level, valid_time, lat, lon, step_h, base_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, units, ingested_at
    FROM grid_values
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
)
SELECT variable, level, valid_time, lat, lon,
       CASE WHEN units = 'K' THEN value - 273.15 WHEN units = 'Pa' THEN value / 100 ELSE value * 1000 END AS value,
       CASE WHEN units = 'K' THEN 'degC' WHEN units = 'Pa' THEN 'hPa' ELSE 'mm' END AS unit
FROM clean
WHERE units IN ('K', 'Pa') OR (variable IN ('tp', 'ro', 'sf') AND units = 'm')
