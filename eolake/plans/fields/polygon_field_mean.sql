-- Hourly mean 2 m temperature over grid points inside the region polygon (edges included).
WITH clean AS (
    SELECT variable, level_type, level, valid_time, lat, lon, step_h, base_time,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, units, ingested_at
    FROM grid_values
    QUALIFY row_number() OVER (
        PARTITION BY variable, level, valid_time, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST
    ) = 1
),
t AS (SELECT * FROM clean WHERE variable = '2t'),
edges AS (
    SELECT * FROM (VALUES (2.0, -20.0, 30.0, -20.0), (30.0, -20.0, 30.0, -8.0), (30.0, -8.0, 16.0, -2.0),
                          (16.0, -2.0, 2.0, -8.0), (2.0, -8.0, 2.0, -20.0)) e(x1, y1, x2, y2)
),
pts AS (SELECT DISTINCT lat, lon FROM t),
flags AS (
    SELECT lat, lon,
           sum(CASE WHEN (y1 > lat) <> (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1) THEN 1 ELSE 0 END) % 2 = 1 AS inside,
           bool_or((x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) = 0
                   AND lon BETWEEN least(x1, x2) AND greatest(x1, x2) AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
    FROM pts, edges GROUP BY lat, lon
)
SELECT valid_time, avg(value) AS mean_k, count(value) AS n_points
FROM t JOIN flags USING (lat, lon) WHERE inside OR on_edge GROUP BY valid_time
