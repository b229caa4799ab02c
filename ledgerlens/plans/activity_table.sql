-- All-history activity per account.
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
alerts AS (
  SELECT nullif(regexp_replace(acct, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS acct, CAST(date_diff('day', origin.d0, (CASE WHEN regexp_full_match(event_date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(event_date_raw AS DATE)
      WHEN regexp_full_match(event_date_raw, '[0-9]{8}') THEN try_cast(substr(event_date_raw, 1, 4) || '-' || substr(event_date_raw, 5, 2) || '-' || substr(event_date_raw, 7, 2) AS DATE)
      WHEN regexp_full_match(event_date_raw, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_cast(split_part(event_date_raw, '/', 1) || '-' || lpad(split_part(event_date_raw, '/', 2), 2, '0') || '-' || lpad(split_part(event_date_raw, '/', 3), 2, '0') AS DATE)
 END)) AS INTEGER) AS event_day
  FROM acct_alert, origin
),
alerts_clean AS (SELECT * FROM alerts WHERE acct IS NOT NULL AND event_day IS NOT NULL),
pos AS (SELECT acct, CAST(min(event_day) AS INTEGER) AS event_day, 1 AS label, 0 AS is_unlabeled FROM alerts_clean GROUP BY acct),
last_days AS (SELECT acct, max(txn_day) AS last_txn_day FROM legs GROUP BY acct),
bin_counts AS (SELECT acct, min5_bin, count(*) AS c FROM legs WHERE min5_bin IS NOT NULL GROUP BY acct, min5_bin),
bin_ent AS (
  SELECT acct, -sum(c / n * ln(c / n)) AS bin5_entropy
  FROM (SELECT acct, c, sum(c) OVER (PARTITION BY acct) AS n FROM bin_counts) GROUP BY acct
),
act AS (
  SELECT acct, count(*) AS tx_cnt, count(DISTINCT counterparty) AS uniq_ctp,
         coalesce(stddev_pop(abs(txn_amt)), 0.0) AS amt_abs_std
  FROM legs GROUP BY acct
),
activity AS (
  SELECT act.acct, act.tx_cnt, act.uniq_ctp, act.amt_abs_std, coalesce(bin_ent.bin5_entropy, 0.0) AS bin5_entropy
  FROM act LEFT JOIN bin_ent USING (acct)
),
pool AS (
  SELECT l.acct, CAST(l.last_txn_day + 1 AS INTEGER) AS event_day, coalesce(a.tx_cnt, 0) AS tx_cnt,
         coalesce(a.uniq_ctp, 0) AS uniq_ctp, coalesce(a.bin5_entropy, 0.0) AS bin5_entropy,
         coalesce(a.amt_abs_std, 0.0) AS amt_abs_std
  FROM last_days l LEFT JOIN activity a USING (acct)
  WHERE l.acct NOT IN (SELECT acct FROM pos)
),
need AS (SELECT CAST(greatest(1, 20 * count(*)) AS BIGINT) AS need FROM pos),
neg AS (
  SELECT acct, event_day, 0 AS label, 1 AS is_unlabeled,
         row_number() OVER (ORDER BY tx_cnt DESC, uniq_ctp DESC, round(bin5_entropy, 9) DESC,
                            round(amt_abs_std, 9) DESC, acct) AS neg_rank
  FROM pool
  QUALIFY neg_rank <= (SELECT need FROM need)
),
keys AS (
  SELECT acct, event_day, label, is_unlabeled FROM pos
  UNION ALL
  SELECT acct, event_day, label, is_unlabeled FROM neg
)
SELECT acct, tx_cnt, uniq_ctp, amt_abs_std, bin5_entropy FROM activity
