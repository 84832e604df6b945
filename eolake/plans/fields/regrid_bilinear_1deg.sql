-- 2 m temperature bilinearly interpolated onto integer degrees inside the source span.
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
lats AS (SELECT DISTINCT lat FROM t),
lons AS (SELECT DISTINCT lon FROM t),
tl AS (
    SELECT g AS t_lat, (SELECT max(lat) FROM lats WHERE lat <= g) AS lat0, (SELECT min(lat) FROM lats WHERE lat >= g) AS lat1
    FROM range(CAST(ceil((SELECT min(lat) FROM lats)) AS BIGINT), CAST(floor((SELECT max(lat) FROM lats)) AS BIGINT) + 1) r(g)
),
tn AS (
    SELECT g AS t_lon, (SELECT max(lon) FROM lons WHERE lon <= g) AS lon0, (SELECT min(lon) FROM lons WHERE lon >= g) AS lon1
    FROM range(CAST(ceil((SELECT min(lon) FROM lons)) AS BIGINT), CAST(floor((SELECT max(lon) FROM lons)) AS BIGINT) + 1) r(g)
),
st AS (SELECT * FROM (SELECT DISTINCT valid_time FROM t), tl, tn),
w AS (
    SELECT st.*,
           CASE WHEN lat1 = lat0 THEN 0 ELSE (t_lat - lat0) / (lat1 - lat0) END AS wy,
           CASE WHEN lon1 = lon0 THEN 0 ELSE (t_lon - lon0) / (lon1 - lon0) END AS wx,
           a.value AS v_ll, b.value AS v_lh, c.value AS v_hl, d.value AS v_hh
    FROM st
    LEFT JOIN t a ON a.valid_time = st.valid_time AND a.lat = lat0 AND a.lon = lon0
    LEFT JOIN t b ON b.valid_time = st.valid_time AND b.lat = lat0 AND b.lon = lon1
    LEFT JOIN t c ON c.valid_time = st.valid_time AND c.lat = lat1 AND c.lon = lon0
    LEFT JOIN t d ON d.valid_time = st.valid_time AND d.lat = lat1 AND d.lon = lon1
)
SELECT valid_time, CAST(t_lat AS DOUBLE) AS lat, CAST(t_lon AS DOUBLE) AS lon,
       v_ll * (1 - wy) * (1 - wx) + v_lh * (1 - wy) * wx + v_hl * wy * (1 - wx) + v_hh * wy * wx AS value
FROM w
