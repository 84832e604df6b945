-- Binary log loss per probabilistic model.
WITH p AS (SELECT DISTINCT * FROM eval_scores WHERE label IS NOT NULL),
c AS (SELECT model, label, least(greatest(score, 1e-15), 1 - 1e-15) AS q FROM p WHERE score IS NOT NULL)
SELECT model, count(*) AS n, avg(-(label * ln(q) + (1 - label) * ln(1 - q))) AS log_loss FROM c GROUP BY model
