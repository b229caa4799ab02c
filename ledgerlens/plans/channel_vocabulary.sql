-- Channel and currency-bucket vocabularies with their leg counts.
WITH
origin AS (SELECT min((CASE WHEN regexp_full_match(txn_date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(txn_date_raw AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{8}') THEN try_cast(substr(txn_date_raw, 1, 4) || '-' || substr(txn_date_raw, 5, 2) || '-' || substr(txn_date_raw, 7, 2) AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_cast(split_part(txn_date_raw, '/', 1) || '-' || lpad(split_part(txn_date_raw, '/', 2), 2, '0') || '-' || lpad(split_part(txn_date_raw, '/', 3), 2, '0') AS DATE)
 END)) AS d0 FROM acct_transaction),
cap AS (SELECT quantile_cont(abs(txn_amt), 0.995) AS cap FROM acct_transaction WHERE txn_amt IS NOT NULL),
clean0 AS (
  SELECT nullif(regexp_replace(from_acct, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS from_acct, nullif(regexp_replace(to_acct, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS to_acct,
         CAST(date_diff('day', origin.d0, (CASE WHEN regexp_full_match(txn_date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(txn_date_raw AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{8}') THEN try_cast(substr(txn_date_raw, 1, 4) || '-' || substr(txn_date_raw, 5, 2) || '-' || substr(txn_date_raw, 7, 2) AS DATE)
      WHEN regexp_full_match(txn_date_raw, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_cast(split_part(txn_date_raw, '/', 1) || '-' || lpad(split_part(txn_date_raw, '/', 2), 2, '0') || '-' || lpad(split_part(txn_date_raw, '/', 3), 2, '0') AS DATE)
 END)) AS INTEGER) AS txn_day,
         (CASE WHEN contains(txn_time, ':') THEN
        CASE WHEN regexp_full_match(split_part(txn_time, ':', 1), '[0-9]+') AND regexp_full_match(split_part(txn_time, ':', 2), '[0-9]+')
             THEN try_cast(split_part(txn_time, ':', 1) AS INTEGER) * 60 + try_cast(split_part(txn_time, ':', 2) AS INTEGER) END
      WHEN regexp_full_match(txn_time, '[0-9]{4}') THEN CAST(substr(txn_time, 1, 2) AS INTEGER) * 60 + CAST(substr(txn_time, 3, 2) AS INTEGER)
      WHEN regexp_full_match(txn_time, '[0-9]+') THEN try_cast(txn_time AS INTEGER)
 END) AS min_of_day,
         CASE WHEN txn_amt IS NULL THEN NULL WHEN cap.cap IS NULL THEN txn_amt
              WHEN txn_amt > cap.cap THEN cap.cap WHEN txn_amt < -cap.cap THEN -cap.cap ELSE txn_amt END AS txn_amt,
         CASE WHEN is_self_txn = 'Y' THEN 1 WHEN is_self_txn = 'N' THEN 0 ELSE -1 END AS is_self_txn_num,
         CASE WHEN try_cast(from_acct_type AS DOUBLE) = 1 THEN 1 ELSE 0 END AS from_is_our_bank,
         CASE WHEN try_cast(to_acct_type AS DOUBLE) = 1 THEN 1 ELSE 0 END AS to_is_our_bank,
         CASE WHEN upper(currency_type) IN ('TWD', 'USD') THEN upper(currency_type) ELSE 'OTHER' END AS currency_bucket,
         coalesce(channel_type, 'UNK') AS channel_type
  FROM acct_transaction, origin, cap
),
clean AS (
  SELECT from_acct, to_acct, txn_day, min_of_day,
         CAST(min_of_day // 5 * 5 AS INTEGER) AS min5_bin,
         CASE WHEN min_of_day >= 1320 OR min_of_day < 360 THEN 1 ELSE 0 END AS is_night,
         CASE WHEN (min_of_day >= 540 AND min_of_day < 720) OR (min_of_day >= 840 AND min_of_day < 1020) THEN 1 ELSE 0 END AS is_peak,
         txn_amt, is_self_txn_num, from_is_our_bank, to_is_our_bank, currency_bucket, channel_type
  FROM clean0
),
legs AS (
  SELECT * FROM (
    SELECT from_acct AS acct, to_acct AS counterparty, txn_day, txn_amt, 0.0 AS amt_in, txn_amt AS amt_out,
           is_self_txn_num, from_is_our_bank AS is_our_bank, channel_type, currency_bucket, min_of_day, min5_bin, is_night, is_peak
    FROM clean
    UNION ALL
    SELECT to_acct, from_acct, txn_day, txn_amt, txn_amt, 0.0,
           is_self_txn_num, to_is_our_bank, channel_type, currency_bucket, min_of_day, min5_bin, is_night, is_peak
    FROM clean
  ) WHERE acct IS NOT NULL AND txn_day IS NOT NULL
),
vocab AS (SELECT 'channel' AS family, '01' AS value UNION ALL SELECT 'channel' AS family, '02' AS value UNION ALL SELECT 'channel' AS family, '03' AS value UNION ALL SELECT 'channel' AS family, '04' AS value UNION ALL SELECT 'channel' AS family, '05' AS value UNION ALL SELECT 'channel' AS family, '06' AS value UNION ALL SELECT 'channel' AS family, '07' AS value UNION ALL SELECT 'channel' AS family, '99' AS value UNION ALL SELECT 'channel' AS family, 'UNK' AS value UNION ALL SELECT 'currency', 'OTHER' UNION ALL SELECT 'currency', 'TWD' UNION ALL SELECT 'currency', 'USD'),
counts AS (SELECT 'channel' AS family, channel_type AS value, count(*) AS n FROM legs GROUP BY channel_type
             UNION ALL SELECT 'currency', currency_bucket, count(*) FROM legs GROUP BY currency_bucket)
SELECT v.family, v.value, coalesce(c.n, 0) AS n_legs FROM vocab v LEFT JOIN counts c USING (family, value)
