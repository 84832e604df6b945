-- Newest record per item.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
)
SELECT item_id, collection, datetime, start_datetime, end_datetime, bbox, cloud_cover, platform, storage_tier, order_status, updated
FROM items
