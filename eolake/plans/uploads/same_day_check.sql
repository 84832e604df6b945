-- Folder date against the date in the item name, for dated levels.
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
fo AS (
    SELECT collection_id, folder, any_value(level) AS level, min(folder_date) AS folder_date,
           any_value(additional_property_keys) AS keys
    FROM files GROUP BY collection_id, folder
),
n AS (
    SELECT *, CASE WHEN level = 'NONE' AND NOT starts_with(folder, collection_id || '_') THEN collection_id || '_' || folder ELSE folder END AS fname
    FROM fo
),
h AS (
    SELECT *, split_part(fname, '__', 1) AS head,
           CASE WHEN contains(fname, '__') THEN string_split(fname, '__')[2:] ELSE []::VARCHAR[] END AS suffix,
           coalesce(keys, []::VARCHAR[]) AS k
    FROM n
),
q AS (
    SELECT *, string_split(head[length(collection_id) + 2:], '_') AS parts FROM h
),
t AS (
    SELECT *,
        CASE WHEN regexp_full_match(coalesce(parts[1], ''), '\d{8}T\d{6}') THEN try_strptime(parts[1], '%Y%m%dT%H%M%S') END AS t1,
        CASE WHEN regexp_full_match(coalesce(parts[2], ''), '\d{8}T\d{6}') THEN try_strptime(parts[2], '%Y%m%dT%H%M%S') END AS t2
    FROM q
),
e AS (
    SELECT *, CASE WHEN NOT starts_with(head, collection_id || '_') THEN 'prefix'
                   WHEN len(parts) NOT IN (1, 2) THEN 'parts'
                   WHEN t1 IS NULL OR (len(parts) = 2 AND t2 IS NULL) THEN 'date'
                   WHEN len(k) > 0 AND len(k) <> len(suffix) THEN 'suffix' END AS error
    FROM t
)
SELECT collection_id, folder, folder_date, CAST(coalesce(CASE WHEN len(parts) = 1 THEN t1 END, t1) AS DATE) AS item_date,
       folder_date = CAST(t1 AS DATE) AS same_day
FROM e WHERE level <> 'NONE' AND error IS NULL
