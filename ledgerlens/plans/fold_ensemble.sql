-- Mean fold-model probability per test account.
SELECT acct, avg(prob) AS raw_mean, count(*) AS n_models FROM model_score WHERE split = 'test' AND model LIKE 'fold\_%' ESCAPE '\' GROUP BY acct
