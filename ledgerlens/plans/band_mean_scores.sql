-- Mean band-model probability per test account.
SELECT acct, avg(prob) AS rank_score FROM model_score WHERE split = 'test' AND model LIKE 'band\_%' ESCAPE '\' GROUP BY acct
