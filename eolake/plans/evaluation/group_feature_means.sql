-- Mean of the first two features per group.
WITH s AS (SELECT DISTINCT * FROM training_samples)
SELECT grp, avg(CASE WHEN isnan(features[1]) THEN NULL ELSE CAST(features[1] AS DOUBLE) END) AS mean_x,
       avg(CASE WHEN isnan(features[2]) THEN NULL ELSE CAST(features[2] AS DOUBLE) END) AS mean_y, count(*) AS n
FROM s GROUP BY grp
