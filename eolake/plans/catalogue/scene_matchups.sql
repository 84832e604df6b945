-- Radar and optical scenes over the same ground within a day: two edges cross or touch, or one shape holds the other.
WITH latest AS (
    SELECT * FROM catalog_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
),
scenes AS (
    SELECT item_id, lower(trim(instrument)) AS kind, cloud_cover,
           coalesce(datetime, start_datetime) AS time,
           coalesce(geometry.coordinates[1], CASE WHEN bbox IS NOT NULL THEN
               [[bbox[1], bbox[2]], [bbox[3], bbox[2]], [bbox[3], bbox[4]], [bbox[1], bbox[4]], [bbox[1], bbox[2]]] END) AS ring
    FROM latest
),
pairs AS (
    SELECT r.item_id AS radar_id, o.item_id AS optical_id, epoch_us(o.time) - epoch_us(r.time) AS apart, o.cloud_cover,
           r.ring AS a, o.ring AS b
    FROM scenes r JOIN scenes o ON r.kind = 'c-sar' AND o.kind = 'msi' AND abs(epoch_us(o.time) - epoch_us(r.time)) <= 86400000000
),
first_corners AS (SELECT *, unnest(range(1, len(a))) AS i FROM pairs),
corners AS (SELECT *, unnest(range(1, len(b))) AS j FROM first_corners),
edges AS (
    SELECT *, a[i][1] AS ax, a[i][2] AS ay, a[i + 1][1] AS bx, a[i + 1][2] AS by_,
           b[j][1] AS cx, b[j][2] AS cy, b[j + 1][1] AS dx, b[j + 1][2] AS dy
    FROM corners
),
turns AS (
    SELECT *, sign((bx - ax) * (cy - ay) - (by_ - ay) * (cx - ax)) * sign((bx - ax) * (dy - ay) - (by_ - ay) * (dx - ax)) AS t1,
           sign((dx - cx) * (ay - cy) - (dy - cy) * (ax - cx)) * sign((dx - cx) * (by_ - cy) - (dy - cy) * (bx - cx)) AS t2
    FROM edges
)
SELECT radar_id, optical_id, apart / 3.6e9 AS hours_apart, any_value(cloud_cover) AS cloud_cover
FROM turns
GROUP BY radar_id, optical_id, apart
HAVING bool_or(t1 <= 0 AND t2 <= 0
               AND greatest(least(ax, bx), least(cx, dx)) <= least(greatest(ax, bx), greatest(cx, dx))
               AND greatest(least(ay, by_), least(cy, dy)) <= least(greatest(ay, by_), greatest(cy, dy)))
    OR count(DISTINCT i) FILTER ((ay > b[1][2]) <> (by_ > b[1][2]) AND b[1][1] < ax + (bx - ax) * (b[1][2] - ay) / (by_ - ay)) % 2 = 1
    OR count(DISTINCT j) FILTER ((cy > a[1][2]) <> (dy > a[1][2]) AND a[1][1] < cx + (dx - cx) * (a[1][2] - cy) / (dy - cy)) % 2 = 1
