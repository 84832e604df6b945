WITH n AS (
    SELECT * FROM catalog_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
)
SELECT item_id, collection, bbox, updated FROM n
WHERE bbox[1] <= 36 AND bbox[3] >= 0 AND bbox[2] <= 0 AND bbox[4] >= -20
