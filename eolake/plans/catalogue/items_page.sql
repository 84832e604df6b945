-- Page 3 of 50 items in (collection, date, id) order.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY collection, coalesce(datetime, start_datetime) ASC NULLS LAST, item_id) AS INTEGER) AS position, item_id
    FROM items
) WHERE position BETWEEN 101 AND 150
