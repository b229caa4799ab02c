-- ROC AUC of out-of-fold probabilities per fold and pooled, ties counting one half.
WITH
t AS (SELECT CAST(fold AS VARCHAR) AS g, label, prob FROM model_score WHERE split = 'train'
       UNION ALL SELECT 'all', label, prob FROM model_score WHERE split = 'train'),
pairs AS (
  SELECT p.g, sum(CASE WHEN p.prob > n.prob THEN 1.0 WHEN p.prob = n.prob THEN 0.5 ELSE 0.0 END) AS s, count(*) AS np
  FROM t p JOIN t n ON p.g = n.g AND p.label = 1 AND n.label = 0 GROUP BY p.g
)
SELECT t.g AS fold, count(*) AS n_rows, count_if(t.label = 1) AS n_pos, max(pairs.s / pairs.np) AS auc
FROM t LEFT JOIN pairs USING (g) WHERE t.g IS NOT NULL GROUP BY t.g
