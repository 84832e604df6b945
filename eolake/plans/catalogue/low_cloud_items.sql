-- Items with cloud cover below 20.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
)
SELECT item_id, collection, cloud_cover FROM items WHERE cloud_cover < 20
