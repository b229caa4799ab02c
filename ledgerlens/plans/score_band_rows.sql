-- Training rows whose probability lies between its 3rd and 15th percentiles.
WITH
b AS (SELECT quantile_cont(prob, 0.03) AS lo, quantile_cont(prob, 0.15) AS hi FROM model_score WHERE split = 'train'),
rows_in AS (SELECT acct, label, prob FROM model_score, b WHERE split = 'train' AND prob BETWEEN b.lo AND b.hi)
SELECT * FROM rows_in
