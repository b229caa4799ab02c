-- The 0.995 quantile of absolute amounts, linearly interpolated, and how many amounts it saw.
WITH
a AS (SELECT abs(txn_amt) AS v FROM acct_transaction WHERE txn_amt IS NOT NULL)
SELECT quantile_cont(v, 0.995) AS cap, count(*) AS n_amounts FROM a
