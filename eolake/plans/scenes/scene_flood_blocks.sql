-- Flood mask coarsened to 500 m blocks by median, partial blocks trimmed.
WITH p AS (
    SELECT scene_id, row, col,
           max(CASE WHEN band = 'B03' AND dn <> 0 THEN CAST(dn AS DOUBLE) END) AS green,
           max(CASE WHEN band = 'B04' AND dn <> 0 THEN CAST(dn AS DOUBLE) END) AS red,
           max(CASE WHEN band = 'B08' AND dn <> 0 THEN CAST(dn AS DOUBLE) END) AS nir,
           max(pixel_m) AS pixel_m
    FROM scene_pixels GROUP BY scene_id, row, col
),
i AS (
    SELECT *, CASE WHEN green + nir <> 0 THEN (green - nir) / (green + nir) END AS ndwi,
              CASE WHEN nir + red <> 0 THEN (nir - red) / (nir + red) END AS ndvi
    FROM p
),
m AS (SELECT scene_id, row, col, CASE WHEN ndwi > 0 THEN 1 ELSE 0 END AS m, CAST(floor(500 / pixel_m) AS INTEGER) AS n FROM i),
e AS (SELECT scene_id, max(row) + 1 AS r, max(col) + 1 AS c FROM m GROUP BY scene_id),
k AS (
    SELECT m.*, CAST(row // n AS INTEGER) AS "by", CAST(col // n AS INTEGER) AS bx FROM m JOIN e USING (scene_id)
    WHERE row < (r // n) * n AND col < (c // n) * n
)
SELECT scene_id, "by", bx, CASE WHEN median(m) > 0 THEN 1 ELSE 0 END AS flood, count(*) AS n_pixels
FROM k GROUP BY scene_id, "by", bx
