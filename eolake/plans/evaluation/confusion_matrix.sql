-- Counts of every (label, predicted) pair per model over its class grid.
WITH p AS (SELECT DISTINCT * FROM eval_scores WHERE label IS NOT NULL),
k AS (SELECT * FROM (VALUES ('rf3', 3), ('knn3', 3), ('gbt_bin', 2), ('mlp_bin', 2), ('cnn10', 10)) v(model, k)),
g AS (
    SELECT m.model, CAST(l.l AS INTEGER) AS label, CAST(q.q AS INTEGER) AS predicted
    FROM (SELECT DISTINCT model FROM p) m JOIN k USING (model), range(k.k) l(l), range(k.k) q(q)
)
SELECT g.model, g.label, g.predicted, count(p.model) AS n
FROM g LEFT JOIN p ON p.model = g.model AND p.label = g.label AND p.predicted = g.predicted
GROUP BY g.model, g.label, g.predicted
