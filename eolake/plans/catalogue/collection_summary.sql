-- One line per collection with its temporal extent.
SELECT collection_id, trim(title) AS title, description,
       split_part(extent.temporal.interval[1][1], 'T', 1) AS start_date,
       coalesce(split_part(extent.temporal.interval[1][2], 'T', 1), 'open') AS end_date,
       split_part(extent.temporal.interval[1][1], 'T', 1) || ' to ' || coalesce(split_part(extent.temporal.interval[1][2], 'T', 1), 'open') AS extent_text
FROM collections
