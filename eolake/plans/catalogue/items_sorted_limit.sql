-- First 20 items of the largest collection by cloud cover and by date.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
),
top AS (SELECT collection FROM items GROUP BY collection ORDER BY count(*) DESC, collection LIMIT 1),
c AS (SELECT * FROM items WHERE collection = (SELECT collection FROM top))
SELECT * FROM (
    SELECT 'cloud_asc' AS sort, CAST(row_number() OVER (ORDER BY cloud_cover ASC NULLS LAST, item_id) AS INTEGER) AS rank, item_id FROM c
    UNION ALL
    SELECT 'date_desc', CAST(row_number() OVER (ORDER BY coalesce(datetime, start_datetime) DESC NULLS LAST, item_id) AS INTEGER), item_id FROM c
) WHERE rank <= 20
