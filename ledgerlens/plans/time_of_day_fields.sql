-- Distinct time texts with minute of day, five-minute bin and night and peak flags.
WITH
t AS (SELECT txn_time, (CASE WHEN contains(txn_time, ':') THEN
        CASE WHEN regexp_full_match(split_part(txn_time, ':', 1), '[0-9]+') AND regexp_full_match(split_part(txn_time, ':', 2), '[0-9]+')
             THEN try_cast(split_part(txn_time, ':', 1) AS INTEGER) * 60 + try_cast(split_part(txn_time, ':', 2) AS INTEGER) END
      WHEN regexp_full_match(txn_time, '[0-9]{4}') THEN CAST(substr(txn_time, 1, 2) AS INTEGER) * 60 + CAST(substr(txn_time, 3, 2) AS INTEGER)
      WHEN regexp_full_match(txn_time, '[0-9]+') THEN try_cast(txn_time AS INTEGER)
 END) AS m FROM (SELECT DISTINCT txn_time FROM acct_transaction))
SELECT txn_time, m AS min_of_day, CAST(m // 5 * 5 AS INTEGER) AS min5_bin,
       CASE WHEN m >= 1320 OR m < 360 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN (m >= 540 AND m < 720) OR (m >= 840 AND m < 1020) THEN 1 ELSE 0 END AS is_peak
FROM t
