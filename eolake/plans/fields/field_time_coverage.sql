-- Per field and level: distinct times, first and last time, distinct points.
WITH clean AS (
    SELECT variable, level_type, level, valid_time, lat, lon, step_h, base_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, units, ingested_at
    FROM grid_values
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
)
SELECT variable, level, count(DISTINCT valid_time) AS n_times, min(valid_time) AS first_time,
       max(valid_time) AS last_time, count(DISTINCT (lat, lon)) AS n_points
FROM clean GROUP BY variable, level
