-- Area under the ROC curve per probabilistic model, by pair counting.
WITH p AS (SELECT DISTINCT * FROM eval_scores WHERE label IS NOT NULL),
s AS (SELECT model, label, score FROM p WHERE score IS NOT NULL AND label IN (0, 1)),
n AS (SELECT model, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n_pos, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n_neg FROM s GROUP BY model),
w AS (
    SELECT a.model, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
    FROM s a JOIN s b ON a.model = b.model AND a.label = 1 AND b.label = 0 GROUP BY a.model
)
SELECT n.model, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN coalesce(wins, 0) / (n_pos * n_neg) END AS auc
FROM n LEFT JOIN w USING (model)
