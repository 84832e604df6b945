-- Daily temperature range and mean, rain and strongest wind per grid point.
WITH clean AS (
    SELECT variable, valid_time, lat, lon, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM grid_values
    WHERE variable IN ('2t', 'tp', '10u', '10v')
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
),
wind AS (
    SELECT u.valid_time::DATE AS day, u.lat, u.lon, max(sqrt(u.value * u.value + v.value * v.value)) AS wind_max
    FROM clean u JOIN clean v ON u.valid_time = v.valid_time AND u.lat = v.lat AND u.lon = v.lon
    WHERE u.variable = '10u' AND v.variable = '10v'
    GROUP BY ALL
),
days AS (
    SELECT valid_time::DATE AS day, lat, lon,
           min(value - 273.15) FILTER (variable = '2t') AS t_min_c,
           avg(value - 273.15) FILTER (variable = '2t') AS t_mean_c,
           max(value - 273.15) FILTER (variable = '2t') AS t_max_c,
           count(value) FILTER (variable = '2t') AS n_temps,
           1000 * arg_max(value, valid_time) FILTER (variable = 'tp' AND value IS NOT NULL) AS rain_mm
    FROM clean
    GROUP BY ALL
)
SELECT days.*, wind_max FROM days LEFT JOIN wind USING (day, lat, lon)
