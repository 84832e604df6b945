-- Every third grid row and column of the 10 m wind components.
WITH clean AS (
    SELECT variable, level_type, level, valid_time, lat, lon, step_h, base_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, units, ingested_at
    FROM grid_values
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
),
w AS (SELECT * FROM clean WHERE variable IN ('10u', '10v')),
iy AS (SELECT variable, lat, row_number() OVER (PARTITION BY variable ORDER BY lat) - 1 AS iy FROM (SELECT DISTINCT variable, lat FROM w)),
ix AS (SELECT variable, lon, row_number() OVER (PARTITION BY variable ORDER BY lon) - 1 AS ix FROM (SELECT DISTINCT variable, lon FROM w))
SELECT w.variable, valid_time, w.lat, w.lon, value
FROM w JOIN iy USING (variable, lat) JOIN ix USING (variable, lon)
WHERE iy % 3 = 0 AND ix % 3 = 0
