-- Storage tier, order status and first backend per item with defaults.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
)
SELECT item_id, coalesce(storage_tier, 'online') AS storage_tier, coalesce(order_status, 'unknown') AS order_status,
       federation_backends[1] AS backend
FROM items
