-- 2 m temperature counts per Celsius class with open outer ends.
WITH clean AS (
    SELECT variable, level_type, level, valid_time, lat, lon, step_h, base_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, units, ingested_at
    FROM grid_values
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
),
c AS (
    SELECT CASE WHEN t < -10 THEN 0 WHEN t < 0 THEN 1 WHEN t < 10 THEN 2 WHEN t < 20 THEN 3
                WHEN t < 30 THEN 4 WHEN t < 40 THEN 5 ELSE 6 END AS class
    FROM (SELECT value - 273.15 AS t FROM clean WHERE variable = '2t' AND value IS NOT NULL)
)
SELECT class, CAST([NULL, -10, 0, 10, 20, 30, 40, NULL] AS DOUBLE[])[class + 1] AS lower,
       CAST([NULL, -10, 0, 10, 20, 30, 40, NULL] AS DOUBLE[])[class + 2] AS upper, count(*) AS n
FROM c GROUP BY class
