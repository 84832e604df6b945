-- Links without root and self entries.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
)
SELECT item_id, list_filter(links, lambda x: coalesce(x.rel NOT IN ('root', 'self'), true)) AS links,
       CAST(len(links) - len(list_filter(links, lambda x: coalesce(x.rel NOT IN ('root', 'self'), true))) AS INTEGER) AS n_removed
FROM items
