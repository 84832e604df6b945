-- Closed ring of each item's bbox.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
)
SELECT item_id, CASE WHEN bbox IS NULL THEN NULL ELSE
    [[bbox[3], bbox[2]], [bbox[3], bbox[4]], [bbox[1], bbox[4]], [bbox[1], bbox[2]], [bbox[3], bbox[2]]] END AS ring
FROM items
