-- Brute force: every grid node of a pass against every located pixel of the pass.
WITH px AS (
    SELECT pass_id, pix_id, lat, lon, CASE WHEN NOT isnan(bt_ch4) THEN bt_ch4 END AS value
    FROM swath_pixels WHERE lat IS NOT NULL AND lon IS NOT NULL
),
span AS (
    SELECT pass_id, CAST(ceil(min(lat) * 10) AS BIGINT) AS lat0, CAST(floor(max(lat) * 10) AS BIGINT) AS lat1,
           CAST(ceil(min(lon) * 10) AS BIGINT) AS lon0, CAST(floor(max(lon) * 10) AS BIGINT) AS lon1
    FROM px GROUP BY pass_id
),
nodes AS (
    SELECT pass_id, CAST(i AS DOUBLE) / 10.0 AS lat, CAST(j AS DOUBLE) / 10.0 AS lon
    FROM span, generate_series(lat0, lat1) AS a(i), generate_series(lon0, lon1) AS b(j)
),
pairs AS (
    SELECT n.pass_id, n.lat, n.lon, p.pix_id, p.value,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin((radians(n.lat) - radians(p.lat)) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(n.lat)) * pow(sin((radians(n.lon) - radians(p.lon)) / 2), 2)))) AS dist_km
    FROM nodes n JOIN px p USING (pass_id)
),
best AS (
    SELECT pass_id, lat, lon, arg_min(pix_id, (dist_km, pix_id)) AS pix_id,
           arg_min(value, (dist_km, pix_id)) AS value, min(dist_km) AS dist_km
    FROM pairs WHERE dist_km <= 20.0 GROUP BY pass_id, lat, lon
)
SELECT n.pass_id, n.lat, n.lon, b.pix_id, b.value, b.dist_km
FROM nodes n LEFT JOIN best b USING (pass_id, lat, lon)
