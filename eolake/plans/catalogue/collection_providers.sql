-- Comma-joined provider names per collection.
SELECT collection_id, array_to_string(list_transform(providers, lambda p: p.name), ',') AS providers,
       CAST(len(providers) AS INTEGER) AS n_providers
FROM collections
