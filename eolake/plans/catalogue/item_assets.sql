-- One row per asset of every item.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
),
a AS (SELECT item_id, unnest(assets) AS a FROM items)
SELECT item_id, a.key AS asset_key, a.title AS title, a.href AS href, a.type AS type, array_to_string(a.roles, ',') AS roles FROM a
