-- Items of the three largest collections with cloud cover below 50 or unknown.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
),
top AS (SELECT collection FROM items GROUP BY collection ORDER BY count(*) DESC, collection LIMIT 3)
SELECT collection, item_id, cloud_cover FROM items
WHERE collection IN (SELECT collection FROM top) AND (cloud_cover < 50 OR cloud_cover IS NULL)
