-- Distinct ledger date texts with their date and day number from the first valid date.
WITH
origin AS (SELECT min((CASE WHEN regexp_full_match(txn_date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(txn_date_raw AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{8}') THEN try_cast(substr(txn_date_raw, 1, 4) || '-' || substr(txn_date_raw, 5, 2) || '-' || substr(txn_date_raw, 7, 2) AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_cast(split_part(txn_date_raw, '/', 1) || '-' || lpad(split_part(txn_date_raw, '/', 2), 2, '0') || '-' || lpad(split_part(txn_date_raw, '/', 3), 2, '0') AS DATE)
 END)) AS d0 FROM acct_transaction)
SELECT txn_date_raw, (CASE WHEN regexp_full_match(txn_date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(txn_date_raw AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{8}') THEN try_cast(substr(txn_date_raw, 1, 4) || '-' || substr(txn_date_raw, 5, 2) || '-' || substr(txn_date_raw, 7, 2) AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_cast(split_part(txn_date_raw, '/', 1) || '-' || lpad(split_part(txn_date_raw, '/', 2), 2, '0') || '-' || lpad(split_part(txn_date_raw, '/', 3), 2, '0') AS DATE)
 END) AS txn_date_iso,
       CAST(date_diff('day', origin.d0, (CASE WHEN regexp_full_match(txn_date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(txn_date_raw AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{8}') THEN try_cast(substr(txn_date_raw, 1, 4) || '-' || substr(txn_date_raw, 5, 2) || '-' || substr(txn_date_raw, 7, 2) AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_cast(split_part(txn_date_raw, '/', 1) || '-' || lpad(split_part(txn_date_raw, '/', 2), 2, '0') || '-' || lpad(split_part(txn_date_raw, '/', 3), 2, '0') AS DATE)
 END)) AS INTEGER) AS txn_day
FROM (SELECT DISTINCT txn_date_raw FROM acct_transaction WHERE txn_date_raw IS NOT NULL), origin
