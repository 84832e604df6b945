-- Items dated 31 July of any year 2020..2039.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
)
SELECT item_id, collection, CAST(coalesce(datetime, start_datetime) AS DATE) AS day FROM items
WHERE month(coalesce(datetime, start_datetime)) = 7 AND day(coalesce(datetime, start_datetime)) = 31
  AND year(coalesce(datetime, start_datetime)) BETWEEN 2020 AND 2039
