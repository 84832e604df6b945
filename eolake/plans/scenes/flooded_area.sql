-- Flooded pixels and area in km2 per scene.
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
)
SELECT scene_id, CAST(sum(CASE WHEN ndwi > 0 THEN 1 ELSE 0 END) AS BIGINT) AS flooded_pixels,
       sum(CASE WHEN ndwi > 0 THEN pixel_m * pixel_m ELSE 0 END) / 1000000 AS area_km2
FROM i GROUP BY scene_id
