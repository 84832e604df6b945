-- Newest item whose id contains RADAR_01.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
)
SELECT item_id, collection, strftime(coalesce(datetime, start_datetime), '%Y-%m-%dT%H:%M:%SZ') AS datetime_iso
FROM items WHERE contains(item_id, 'RADAR_01')
ORDER BY coalesce(datetime, start_datetime) DESC NULLS LAST, item_id DESC LIMIT 1
