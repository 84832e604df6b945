-- Items dated from 2024-12-10 00:00 to the end of 2024-12-20.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
)
SELECT item_id, collection, coalesce(datetime, start_datetime) AS datetime FROM items
WHERE coalesce(datetime, start_datetime) >= TIMESTAMP '2024-12-10 00:00:00'
  AND coalesce(datetime, start_datetime) < TIMESTAMP '2024-12-21 00:00:00'
