-- Per field and level type: distinct units and levels, time span, smallest latitude and time spacing.
WITH base AS (
    SELECT variable, level_type, list_sort(list(DISTINCT units)) AS units,
           coalesce(list_sort(list(DISTINCT level) FILTER (WHERE level IS NOT NULL)), []) AS levels,
           min(valid_time) AS first_time, max(valid_time) AS last_time
    FROM grid_values GROUP BY variable, level_type
),
lats AS (SELECT DISTINCT variable, level_type, lat FROM grid_values),
lat_step AS (
    SELECT variable, level_type, min(d) AS lat_step_deg FROM (
        SELECT variable, level_type, lat - lag(lat) OVER (PARTITION BY variable, level_type ORDER BY lat) AS d FROM lats
    ) GROUP BY variable, level_type
),
times AS (SELECT DISTINCT variable, level_type, valid_time FROM grid_values),
t_step AS (
    SELECT variable, level_type, min(d) / 3600.0 AS time_step_h FROM (
        SELECT variable, level_type,
               epoch(valid_time) - lag(epoch(valid_time)) OVER (PARTITION BY variable, level_type ORDER BY valid_time) AS d
        FROM times
    ) GROUP BY variable, level_type
)
SELECT b.variable, b.level_type, b.units, b.levels, b.first_time, b.last_time,
       round(l.lat_step_deg, 6) AS lat_step_deg, t.time_step_h
FROM base b JOIN lat_step l USING (variable, level_type) JOIN t_step t USING (variable, level_type)
