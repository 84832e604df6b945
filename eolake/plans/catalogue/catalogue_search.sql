-- Combined search in the two largest collections, newest first, first 20.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
),
top AS (SELECT collection FROM items GROUP BY collection ORDER BY count(*) DESC, collection LIMIT 2),
hits AS (
    SELECT * FROM items
    WHERE collection IN (SELECT collection FROM top)
      AND coalesce(start_datetime, datetime) IS NOT NULL AND coalesce(start_datetime, datetime) <= TIMESTAMP '2024-05-31 23:59:59'
      AND (coalesce(end_datetime, datetime) IS NULL OR coalesce(end_datetime, datetime) >= TIMESTAMP '2024-03-01 00:00:00')
      AND bbox[1] <= 36 AND bbox[3] >= 0 AND bbox[2] <= 0 AND bbox[4] >= -20
      AND storage_tier = 'online'
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY coalesce(datetime, start_datetime) DESC NULLS LAST, item_id) AS INTEGER) AS rank,
           item_id, collection, coalesce(datetime, start_datetime) AS datetime
    FROM hits
) WHERE rank <= 20
