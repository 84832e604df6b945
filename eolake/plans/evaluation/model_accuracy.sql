-- Overall accuracy per model.
WITH p AS (SELECT DISTINCT * FROM eval_scores WHERE label IS NOT NULL)
SELECT model, count(*) AS n, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM p GROUP BY model
