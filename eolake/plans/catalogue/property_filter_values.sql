-- Fields of the open properties per collection; the tables hold texts and nulls only.
WITH n AS (
    SELECT collection, properties_json FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
),
o AS (SELECT collection, properties_json AS j FROM n WHERE json_valid(properties_json) AND json_type(properties_json) = 'OBJECT'),
f AS (SELECT collection, j, unnest(json_keys(j)) AS field FROM o),
v AS (SELECT collection, field, json_extract_string(j, '$."' || field || '"') AS value FROM f)
SELECT collection, field,
       CASE count(DISTINCT value) WHEN 0 THEN 'none' WHEN 1 THEN 'const' ELSE 'enum' END AS kind,
       'scalar' AS shape,
       coalesce(list(DISTINCT value ORDER BY value) FILTER (value IS NOT NULL), []) AS values
FROM v GROUP BY collection, field
