-- Facet values of four fields under the selection platform = optic-2a, storage_tier = online.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
),
v AS (
    SELECT 'collection' AS field, list_sort(list_distinct(list(collection) FILTER (WHERE coalesce(platform = 'optic-2a', false) AND coalesce(storage_tier = 'online', false)))) AS values FROM items
    UNION ALL
    SELECT 'platform', list_sort(list_distinct(list(platform) FILTER (WHERE coalesce(storage_tier = 'online', false)))) FROM items
    UNION ALL
    SELECT 'instrument', list_sort(list_distinct(list(instrument) FILTER (WHERE coalesce(platform = 'optic-2a', false) AND coalesce(storage_tier = 'online', false)))) FROM items
    UNION ALL
    SELECT 'storage_tier', list_sort(list_distinct(list(storage_tier) FILTER (WHERE coalesce(platform = 'optic-2a', false)))) FROM items
)
SELECT field, CASE WHEN len(coalesce(values, [])) = 1 THEN 'const' WHEN len(coalesce(values, [])) > 1 THEN 'enum' ELSE 'none' END AS kind,
       coalesce(values, []) AS values
FROM v
