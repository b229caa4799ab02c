-- Bounds, size and label mix of the score band.
WITH
b AS (SELECT quantile_cont(prob, 0.03) AS lo, quantile_cont(prob, 0.15) AS hi FROM model_score WHERE split = 'train'),
rows_in AS (SELECT acct, label, prob FROM model_score, b WHERE split = 'train' AND prob BETWEEN b.lo AND b.hi)
SELECT (SELECT lo FROM b) AS lo, (SELECT hi FROM b) AS hi, count(*) AS n_rows, count_if(label = 1) AS n_pos,
       CASE WHEN min(label) = max(label) THEN min(label) END AS single_label FROM rows_in
