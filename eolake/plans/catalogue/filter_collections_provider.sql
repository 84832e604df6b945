-- Collections served by Coastal Lab with its roles.
SELECT collection_id, array_to_string(list_filter(providers, lambda p: p.name = 'Coastal Lab')[1].roles, ',') AS roles
FROM collections WHERE len(list_filter(providers, lambda p: p.name = 'Coastal Lab')) > 0
