-- Matches of a datetime and bbox search per collection plus a total row.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
),
hits AS (
    SELECT * FROM items
    WHERE coalesce(start_datetime, datetime) IS NOT NULL AND coalesce(start_datetime, datetime) <= TIMESTAMP '2024-06-30 23:59:59'
      AND (coalesce(end_datetime, datetime) IS NULL OR coalesce(end_datetime, datetime) >= TIMESTAMP '2024-01-01 00:00:00')
      AND bbox[1] <= 36 AND bbox[3] >= 0 AND bbox[2] <= 0 AND bbox[4] >= -20
)
SELECT collection, count(*) AS n FROM hits GROUP BY ROLLUP (collection)
