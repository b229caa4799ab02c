-- How each raw coded ledger value is coded, with its row count.
WITH
raw AS (
  SELECT 'is_self_txn' AS field, is_self_txn AS raw_value FROM acct_transaction UNION ALL
  SELECT 'from_acct_type', from_acct_type FROM acct_transaction UNION ALL
  SELECT 'to_acct_type', to_acct_type FROM acct_transaction UNION ALL
  SELECT 'currency_type', currency_type FROM acct_transaction UNION ALL
  SELECT 'channel_type', channel_type FROM acct_transaction
)
SELECT field, raw_value,
       CASE field
         WHEN 'is_self_txn' THEN CAST(CASE WHEN raw_value = 'Y' THEN 1 WHEN raw_value = 'N' THEN 0 ELSE -1 END AS VARCHAR)
         WHEN 'currency_type' THEN CASE WHEN upper(raw_value) IN ('TWD', 'USD') THEN upper(raw_value) ELSE 'OTHER' END
         WHEN 'channel_type' THEN coalesce(raw_value, 'UNK')
         ELSE CAST(CASE WHEN try_cast(raw_value AS DOUBLE) = 1 THEN 1 ELSE 0 END AS VARCHAR)
       END AS code,
       count(*) AS n_rows
FROM raw GROUP BY field, raw_value
