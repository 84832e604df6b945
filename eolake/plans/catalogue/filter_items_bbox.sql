-- Items whose bbox touches the query box [10, -15, 20, -5].
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
)
SELECT item_id, collection FROM items
WHERE bbox[1] <= 20 AND bbox[3] >= 10 AND bbox[2] <= -5 AND bbox[4] >= -15
