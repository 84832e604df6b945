-- Asset entries per item folder with media type and role.
WITH cfg AS (
    SELECT collection_id, item_folder_level AS level, item_config_optional, thumbnail_regex, overview_regex,
           additional_property_keys, item_asset_ignore_list, item_date_override,
           CASE item_folder_level WHEN 'DD' THEN 3 WHEN 'MM' THEN 2 WHEN 'YYYY' THEN 1 WHEN 'NONE' THEN 0 END AS depth
    FROM collections WHERE item_folder_level IS NOT NULL
),
k AS (SELECT key, any_value(content) AS content FROM object_listing GROUP BY key),
files AS (
    SELECT c.*, k.key, k.content, string_split(k.key, '/') AS p,
           string_split(k.key, '/')[depth + 3] AS folder,
           array_to_string(string_split(k.key, '/')[depth + 4:], '/') AS asset_key,
           array_to_string(string_split(k.key, '/')[2:], '/') AS href,
           string_split(k.key, '/')[-1] AS file_name,
           CASE level WHEN 'DD' THEN try_strptime(p[3] || '-' || p[4] || '-' || p[5], '%Y-%m-%d')
                      WHEN 'MM' THEN try_strptime(p[3] || '-' || p[4] || '-01', '%Y-%m-%d')
                      WHEN 'YYYY' THEN try_strptime(p[3] || '-01-01', '%Y-%m-%d') END::DATE AS folder_date
    FROM k JOIN cfg c ON string_split(k.key, '/')[1] = c.collection_id
    WHERE string_split(k.key, '/')[2] = 'data' AND NOT k.key LIKE '%/' AND len(string_split(k.key, '/')) > depth + 3
),
a AS (
    SELECT *, lower(regexp_extract(file_name, '^.+?(\.[^./]+)$', 1)) AS ext FROM files
    WHERE NOT list_contains(coalesce(item_asset_ignore_list, []), file_name)
),
m AS (
    SELECT *, CASE ext WHEN '.tif' THEN 'image/tiff; application=geotiff; profile=cloud-optimized' WHEN '.png' THEN 'image/png'
        WHEN '.jpg' THEN 'image/jpeg' WHEN '.json' THEN 'application/json' WHEN '.html' THEN 'text/html'
        WHEN '.txt' THEN 'text/plain' WHEN '.xml' THEN 'application/xml' WHEN '.pdf' THEN 'application/pdf'
        WHEN '.nc' THEN 'application/netcdf' WHEN '.csv' THEN 'text/csv' WHEN '.npy' THEN 'application/x-npy' END AS media_type
    FROM a
)
SELECT collection_id, folder, asset_key, href, media_type,
       CASE WHEN coalesce(regexp_matches(file_name, '^(?:' || thumbnail_regex || ')'), false) THEN 'thumbnail'
            WHEN coalesce(regexp_matches(file_name, '^(?:' || overview_regex || ')'), false) THEN 'overview'
            WHEN ext IN ('.tif', '.png', '.jpg', '.nc', '.csv', '.npy') THEN 'data'
            WHEN ext IN ('.json', '.html', '.txt', '.xml', '.pdf') THEN 'metadata' END AS role,
       CASE WHEN media_type IS NULL THEN 'media_type' END AS error
FROM m
