-- Nearly cloud-free scenes over every monitoring site, and the longest time between two of them.
WITH latest AS (
    SELECT * FROM catalog_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
),
scenes AS (
    SELECT item_id, coalesce(datetime, start_datetime) AS time,
           coalesce(geometry.coordinates[1], CASE WHEN bbox IS NOT NULL THEN
               [[bbox[1], bbox[2]], [bbox[3], bbox[2]], [bbox[3], bbox[4]], [bbox[1], bbox[4]], [bbox[1], bbox[2]]] END) AS ring
    FROM latest
    WHERE cloud_cover < 20 AND coalesce(datetime, start_datetime) IS NOT NULL
),
corners AS (SELECT item_id, time, ring, unnest(range(1, len(ring))) AS i FROM scenes),
edges AS (
    SELECT item_id, time, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2 FROM corners
),
sites AS (SELECT DISTINCT lower(trim(location)) AS location, lat, lon FROM point_series),
covered AS (
    SELECT location, lat, lon, item_id, time
    FROM sites JOIN edges ON true
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > lat) <> (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1
        OR bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
                   AND lon BETWEEN least(x1, x2) AND greatest(x1, x2) AND lat BETWEEN least(y1, y2) AND greatest(y1, y2))
),
gaps AS (
    SELECT *, epoch_us(time) / 86400e6 - lag(epoch_us(time) / 86400e6) OVER (PARTITION BY location, lat, lon ORDER BY time) AS gap
    FROM covered
)
SELECT s.location, s.lat, s.lon, count(g.item_id) AS n_scenes, min(g.time) AS first_scene, max(g.time) AS last_scene,
       max(g.gap) AS longest_gap_days
FROM sites s LEFT JOIN gaps g
  ON s.location IS NOT DISTINCT FROM g.location AND s.lat IS NOT DISTINCT FROM g.lat AND s.lon IS NOT DISTINCT FROM g.lon
GROUP BY ALL
