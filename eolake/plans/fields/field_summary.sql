-- Per field and level: count, missing, sum, min, max and mean of values.
WITH clean AS (
    SELECT variable, level_type, level, valid_time, lat, lon, step_h, base_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, units, ingested_at
    FROM grid_values
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
)
SELECT variable, level, count(value) AS n, count(*) - count(value) AS n_missing, sum(value) AS total,
       min(value) AS vmin, max(value) AS vmax, avg(value) AS vmean
FROM clean GROUP BY variable, level
