-- Alerts with a cleaned id and their day on the ledger's scale.
WITH
origin AS (SELECT min((CASE WHEN regexp_full_match(txn_date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(txn_date_raw AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{8}') THEN try_cast(substr(txn_date_raw, 1, 4) || '-' || substr(txn_date_raw, 5, 2) || '-' || substr(txn_date_raw, 7, 2) AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_cast(split_part(txn_date_raw, '/', 1) || '-' || lpad(split_part(txn_date_raw, '/', 2), 2, '0') || '-' || lpad(split_part(txn_date_raw, '/', 3), 2, '0') AS DATE)
 END)) AS d0 FROM acct_transaction),
alerts AS (
  SELECT nullif(regexp_replace(acct, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS acct, CAST(date_diff('day', origin.d0, (CASE WHEN regexp_full_match(event_date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(event_date_raw AS DATE)
      WHEN regexp_full_match(event_date_raw, '[0-9]{8}') THEN try_cast(substr(event_date_raw, 1, 4) || '-' || substr(event_date_raw, 5, 2) || '-' || substr(event_date_raw, 7, 2) AS DATE)
      WHEN regexp_full_match(event_date_raw, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_cast(split_part(event_date_raw, '/', 1) || '-' || lpad(split_part(event_date_raw, '/', 2), 2, '0') || '-' || lpad(split_part(event_date_raw, '/', 3), 2, '0') AS DATE)
 END)) AS INTEGER) AS event_day
  FROM acct_alert, origin
),
alerts_clean AS (SELECT * FROM alerts WHERE acct IS NOT NULL AND event_day IS NOT NULL)
SELECT acct, event_day FROM alerts_clean
