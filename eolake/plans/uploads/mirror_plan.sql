-- Mirroring action per distinct key.
SELECT key, CASE WHEN key LIKE '%/' THEN 'folder'
                 WHEN string_split(key, '/')[-1] = 'item_config.json' OR list_contains(string_split(key, '/'), 'metadata') THEN 'fetch'
                 ELSE 'placeholder' END AS action
FROM (SELECT DISTINCT key FROM object_listing)
