-- First retrieve link per item.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
),
l AS (SELECT item_id, list_filter(links, lambda x: x.rel = 'retrieve')[1] AS l FROM items)
SELECT item_id, l.href AS href, l.title AS title FROM l WHERE l IS NOT NULL
