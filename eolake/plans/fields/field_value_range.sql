-- Least and greatest 2 m temperature in Celsius over a box and period.
WITH clean AS (
    SELECT variable, level_type, level, valid_time, lat, lon, step_h, base_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, units, ingested_at
    FROM grid_values
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
)
SELECT min(value - 273.15) AS min_c, max(value - 273.15) AS max_c, count(value) AS n
FROM clean
WHERE variable = '2t' AND lat BETWEEN -20 AND 0 AND lon BETWEEN 0 AND 36
  AND valid_time BETWEEN TIMESTAMP '2024-06-02 00:00:00' AND TIMESTAMP '2024-06-04 23:00:00'
