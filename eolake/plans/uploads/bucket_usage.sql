-- Objects and bytes per bucket and top-level folder.
WITH o AS (SELECT bucket, key, any_value(size) AS size FROM object_listing WHERE NOT key LIKE '%/' GROUP BY bucket, key)
SELECT bucket, split_part(key, '/', 1) AS top, count(*) AS n_objects, sum(size) AS total_bytes FROM o GROUP BY bucket, top
