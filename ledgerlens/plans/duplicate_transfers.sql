-- Ledger rows occurring more than once, identical in all eleven raw columns.
WITH
g AS (SELECT from_acct, to_acct, txn_date, txn_date_raw, txn_time, txn_amt, is_self_txn, from_acct_type, to_acct_type, currency_type, channel_type, count(*) AS copies FROM acct_transaction GROUP BY ALL)
SELECT * FROM g WHERE copies > 1
