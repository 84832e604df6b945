-- Items whose span overlaps each datetime filter, labelled with the filter text.
WITH items AS (
    SELECT * FROM catalog_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated DESC) = 1
),
f AS (
    SELECT * FROM (VALUES
        ('2024-01-01T00:00:00Z/2024-01-31T23:59:59Z', TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-01-31 23:59:59'),
        ('2024-02-15T00:00:00Z/..', TIMESTAMP '2024-02-15 00:00:00', NULL),
        ('../2023-01-05T00:00:00Z', NULL, TIMESTAMP '2023-01-05 00:00:00'),
        ('2023-06-01T00:00:00Z', TIMESTAMP '2023-06-01 00:00:00', TIMESTAMP '2023-06-01 00:00:00')
    ) v(filter, a, b)
)
SELECT f.filter, i.item_id FROM items i, f
WHERE coalesce(start_datetime, datetime) IS NOT NULL
  AND (f.b IS NULL OR coalesce(start_datetime, datetime) <= f.b)
  AND (f.a IS NULL OR coalesce(end_datetime, datetime) IS NULL OR coalesce(end_datetime, datetime) >= f.a)
