-- Collections matching three free-text queries.
WITH c AS (
    SELECT collection_id, lower(title) AS t, lower(description) AS d, list_transform(keywords, lambda k: lower(k)) AS k FROM collections
),
m AS (
    SELECT collection_id,
        (contains(t, 'radar') OR contains(d, 'radar') OR len(list_filter(k, lambda x: contains(x, 'radar'))) > 0)
        OR (contains(t, 'ocean') OR contains(d, 'ocean') OR len(list_filter(k, lambda x: contains(x, 'ocean'))) > 0) AS q1,
        (contains(t, 'climate') OR contains(d, 'climate') OR len(list_filter(k, lambda x: contains(x, 'climate'))) > 0)
        AND (contains(t, 'level 2') OR contains(d, 'level 2') OR len(list_filter(k, lambda x: contains(x, 'level 2'))) > 0) AS q2,
        (contains(t, 'optical multispectral') OR contains(d, 'optical multispectral')
         OR len(list_filter(k, lambda x: contains(x, 'optical multispectral'))) > 0) AS q3
    FROM c
)
SELECT 'radar,ocean' AS query, collection_id FROM m WHERE q1
UNION ALL SELECT 'climate AND level 2', collection_id FROM m WHERE q2
UNION ALL SELECT '"optical multispectral"', collection_id FROM m WHERE q3
