-- Per raw ledger column: rows, nulls, values failing their rule and padded ids.
WITH
r AS (
  SELECT *, nullif(regexp_replace(from_acct, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS c_from, nullif(regexp_replace(to_acct, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS c_to, (CASE WHEN regexp_full_match(txn_date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(txn_date_raw AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{8}') THEN try_cast(substr(txn_date_raw, 1, 4) || '-' || substr(txn_date_raw, 5, 2) || '-' || substr(txn_date_raw, 7, 2) AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_cast(split_part(txn_date_raw, '/', 1) || '-' || lpad(split_part(txn_date_raw, '/', 2), 2, '0') || '-' || lpad(split_part(txn_date_raw, '/', 3), 2, '0') AS DATE)
 END) AS d, (CASE WHEN contains(txn_time, ':') THEN
        CASE WHEN regexp_full_match(split_part(txn_time, ':', 1), '[0-9]+') AND regexp_full_match(split_part(txn_time, ':', 2), '[0-9]+')
             THEN try_cast(split_part(txn_time, ':', 1) AS INTEGER) * 60 + try_cast(split_part(txn_time, ':', 2) AS INTEGER) END
      WHEN regexp_full_match(txn_time, '[0-9]{4}') THEN CAST(substr(txn_time, 1, 2) AS INTEGER) * 60 + CAST(substr(txn_time, 3, 2) AS INTEGER)
      WHEN regexp_full_match(txn_time, '[0-9]+') THEN try_cast(txn_time AS INTEGER)
 END) AS m
  FROM acct_transaction
)
SELECT 'from_acct' AS column_name, count(*) AS n_rows, count_if(from_acct IS NULL) AS n_null, count_if(from_acct IS NOT NULL AND c_from IS NULL) AS n_invalid, count_if(from_acct IS NOT NULL AND regexp_matches(from_acct, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS n_padded FROM r
UNION ALL
SELECT 'to_acct' AS column_name, count(*) AS n_rows, count_if(to_acct IS NULL) AS n_null, count_if(to_acct IS NOT NULL AND c_to IS NULL) AS n_invalid, count_if(to_acct IS NOT NULL AND regexp_matches(to_acct, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS n_padded FROM r
UNION ALL
SELECT 'txn_date' AS column_name, count(*) AS n_rows, count_if(txn_date IS NULL) AS n_null, count_if(txn_date IS NOT NULL AND false) AS n_invalid, count_if(txn_date IS NOT NULL AND false) AS n_padded FROM r
UNION ALL
SELECT 'txn_date_raw' AS column_name, count(*) AS n_rows, count_if(txn_date_raw IS NULL) AS n_null, count_if(txn_date_raw IS NOT NULL AND d IS NULL) AS n_invalid, count_if(txn_date_raw IS NOT NULL AND false) AS n_padded FROM r
UNION ALL
SELECT 'txn_time' AS column_name, count(*) AS n_rows, count_if(txn_time IS NULL) AS n_null, count_if(txn_time IS NOT NULL AND m IS NULL) AS n_invalid, count_if(txn_time IS NOT NULL AND false) AS n_padded FROM r
UNION ALL
SELECT 'txn_amt' AS column_name, count(*) AS n_rows, count_if(txn_amt IS NULL) AS n_null, count_if(txn_amt IS NOT NULL AND false) AS n_invalid, count_if(txn_amt IS NOT NULL AND false) AS n_padded FROM r
UNION ALL
SELECT 'is_self_txn' AS column_name, count(*) AS n_rows, count_if(is_self_txn IS NULL) AS n_null, count_if(is_self_txn IS NOT NULL AND is_self_txn NOT IN ('Y', 'N', 'UNK')) AS n_invalid, count_if(is_self_txn IS NOT NULL AND false) AS n_padded FROM r
UNION ALL
SELECT 'from_acct_type' AS column_name, count(*) AS n_rows, count_if(from_acct_type IS NULL) AS n_null, count_if(from_acct_type IS NOT NULL AND try_cast(from_acct_type AS DOUBLE) IS NULL) AS n_invalid, count_if(from_acct_type IS NOT NULL AND false) AS n_padded FROM r
UNION ALL
SELECT 'to_acct_type' AS column_name, count(*) AS n_rows, count_if(to_acct_type IS NULL) AS n_null, count_if(to_acct_type IS NOT NULL AND try_cast(to_acct_type AS DOUBLE) IS NULL) AS n_invalid, count_if(to_acct_type IS NOT NULL AND false) AS n_padded FROM r
UNION ALL
SELECT 'currency_type' AS column_name, count(*) AS n_rows, count_if(currency_type IS NULL) AS n_null, count_if(currency_type IS NOT NULL AND NOT regexp_full_match(currency_type, '[A-Z]{3}')) AS n_invalid, count_if(currency_type IS NOT NULL AND false) AS n_padded FROM r
UNION ALL
SELECT 'channel_type' AS column_name, count(*) AS n_rows, count_if(channel_type IS NULL) AS n_null, count_if(channel_type IS NOT NULL AND false) AS n_invalid, count_if(channel_type IS NOT NULL AND false) AS n_padded FROM r
