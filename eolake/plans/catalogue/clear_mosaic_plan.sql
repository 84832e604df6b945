-- The scene with the fewest clouds over every quarter-degree cell and month.
WITH latest AS (
    SELECT * FROM catalog_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
),
scenes AS (
    SELECT item_id, cloud_cover, coalesce(datetime, start_datetime) AS time,
           coalesce(geometry.coordinates[1], CASE WHEN bbox IS NOT NULL THEN
               [[bbox[1], bbox[2]], [bbox[3], bbox[2]], [bbox[3], bbox[4]], [bbox[1], bbox[4]], [bbox[1], bbox[2]]] END) AS ring
    FROM latest
    WHERE cloud_cover IS NOT NULL AND NOT isnan(cloud_cover) AND coalesce(datetime, start_datetime) IS NOT NULL
),
bands AS (
    SELECT *, unnest(range(floor(list_min([p[2] FOR p IN ring]) * 4)::BIGINT, ceil(list_max([p[2] FOR p IN ring]) * 4)::BIGINT + 1))
              * 0.25 + 0.125 AS lat
    FROM scenes
),
centres AS (
    SELECT *, unnest(range(floor(list_min([p[1] FOR p IN ring]) * 4)::BIGINT, ceil(list_max([p[1] FOR p IN ring]) * 4)::BIGINT + 1))
              * 0.25 + 0.125 AS lon
    FROM bands
),
corners AS (SELECT *, unnest(range(1, len(ring))) AS i FROM centres),
edges AS (
    SELECT item_id, cloud_cover, time, lat::DOUBLE AS lat, lon::DOUBLE AS lon,
           ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM corners
),
covered AS (
    SELECT item_id, cloud_cover, time, lat, lon
    FROM edges
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > lat) <> (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1
        OR bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
                   AND lon BETWEEN least(x1, x2) AND greatest(x1, x2) AND lat BETWEEN least(y1, y2) AND greatest(y1, y2))
)
SELECT date_trunc('month', time)::DATE AS month, lat, lon, item_id, cloud_cover,
       count(*) OVER (PARTITION BY date_trunc('month', time), lat, lon) AS n_scenes
FROM covered
QUALIFY row_number() OVER (PARTITION BY date_trunc('month', time), lat, lon ORDER BY cloud_cover, time DESC, item_id) = 1
