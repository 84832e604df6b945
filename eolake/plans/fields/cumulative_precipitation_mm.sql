-- Running precipitation total in mm per grid point over a box and period.
WITH clean AS (
    SELECT variable, level_type, level, valid_time, lat, lon, step_h, base_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, units, ingested_at
    FROM grid_values
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
),
tp AS (SELECT * FROM clean WHERE variable = 'tp'),
inc AS (
    SELECT a.lat, a.lon, a.valid_time,
           CASE WHEN a.value IS NULL THEN 0 ELSE a.value - coalesce(b.value, 0) END AS inc
    FROM tp a LEFT JOIN tp b
      ON b.lat = a.lat AND b.lon = a.lon AND b.base_time = a.base_time
      AND b.valid_time = a.valid_time - INTERVAL 1 HOUR
      AND b.level IS NOT DISTINCT FROM a.level
)
SELECT lat, lon, valid_time,
       1000 * sum(inc) OVER (PARTITION BY lat, lon ORDER BY valid_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_mm
FROM inc
WHERE lat BETWEEN -20 AND 0 AND lon BETWEEN 0 AND 36
  AND valid_time BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-06-03 23:00:00'
