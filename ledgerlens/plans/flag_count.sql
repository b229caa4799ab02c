-- Accounts to flag: test accounts times 1 - 0.933, rounded half to even.
WITH
n AS (SELECT count(DISTINCT acct) AS n_accounts FROM model_score WHERE split = 'test')
SELECT n_accounts, CAST(1.0 AS DOUBLE) - CAST(0.933 AS DOUBLE) AS rate, CAST(round_even(n_accounts * (CAST(1.0 AS DOUBLE) - CAST(0.933 AS DOUBLE)), 0) AS BIGINT) AS k FROM n
