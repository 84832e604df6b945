-- Newest item versions with their self and collection links and their collection's title and licence.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
)
SELECT i.item_id, i.collection, trim(c.title) AS collection_title, c.license,
       list_filter(i.links, lambda x: x.rel = 'self')[1].href AS self_href,
       list_filter(i.links, lambda x: x.rel = 'collection')[1].href AS collection_href
FROM items i LEFT JOIN collections c ON c.collection_id = i.collection
