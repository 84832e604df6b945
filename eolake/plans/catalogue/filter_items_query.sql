-- Items with experiment ssp3 or ssp5 and variable 2t.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
)
SELECT item_id, json_extract_string(properties_json, '$.experiment') AS experiment,
       json_extract_string(properties_json, '$.variable') AS variable
FROM items
WHERE json_extract_string(properties_json, '$.experiment') IN ('ssp3', 'ssp5')
  AND json_extract_string(properties_json, '$.variable') = '2t'
