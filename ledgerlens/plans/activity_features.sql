-- Counts, money flows and behaviour ratios over each training key's window.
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
),
tr_pairs AS (
  SELECT k.acct, k.event_day, k.label, l.counterparty, l.txn_day, l.txn_amt, l.amt_in, l.amt_out, l.is_self_txn_num,
         l.is_our_bank, l.channel_type, l.currency_bucket, l.min_of_day, l.min5_bin, l.is_night, l.is_peak,
         k.event_day - l.txn_day AS delta_days
  FROM keys k JOIN legs l USING (acct)
  WHERE k.event_day - l.txn_day >= 1
),
tr_width AS (
  SELECT CASE WHEN min(delta_days) <= 60 THEN 60 WHEN min(delta_days) <= 90 THEN 90 END AS width FROM tr_pairs
),
tr_wl AS (
  SELECT p.* FROM tr_pairs p, tr_width w WHERE w.width IS NULL OR p.delta_days <= w.width
),
tr_alg AS (
  SELECT acct, count(*) AS tx_cnt, count_if(amt_in > 0) AS in_cnt, count_if(amt_out > 0) AS out_cnt,
         sum(amt_in) AS amt_in_sum, sum(amt_out) AS amt_out_sum, avg(abs(txn_amt)) AS amt_abs_mean,
         stddev_pop(abs(txn_amt)) AS amt_abs_std, max(txn_amt) AS amt_max, count(DISTINCT txn_day) AS active_days,
         avg(CASE WHEN is_self_txn_num = 1 THEN 1.0 ELSE 0.0 END) AS self_ratio, avg(is_our_bank) AS ourbank_ratio,
         avg(is_night) AS night_ratio, avg(is_peak) AS peak_ratio,
         count_if(channel_type = '01') AS chan_01,
         count_if(channel_type = '02') AS chan_02,
         count_if(channel_type = '03') AS chan_03,
         count_if(channel_type = '04') AS chan_04,
         count_if(channel_type = '05') AS chan_05,
         count_if(channel_type = '06') AS chan_06,
         count_if(channel_type = '07') AS chan_07,
         count_if(channel_type = '99') AS chan_99,
         count_if(channel_type = 'UNK') AS chan_UNK,
         count_if(currency_bucket = 'OTHER') AS ccy_OTHER,
         count_if(currency_bucket = 'TWD') AS ccy_TWD,
         count_if(currency_bucket = 'USD') AS ccy_USD
  FROM tr_wl GROUP BY acct
),
tr_ctp AS (
  SELECT acct, count(*) AS uniq_ctp, -sum(p * ln(p + 1e-12)) AS ctp_entropy, sum(p * p) AS ctp_herfindahl
  FROM (SELECT acct, c / sum(c) OVER (PARTITION BY acct) AS p
        FROM (SELECT acct, counterparty, count(*) AS c FROM tr_wl WHERE counterparty IS NOT NULL GROUP BY acct, counterparty))
  GROUP BY acct
),
tr_bin AS (
  SELECT acct, count(*) AS bin5_cnt, max(p) AS bin5_top1_ratio, -sum(p * ln(p + 1e-12)) AS bin5_entropy
  FROM (SELECT acct, c / sum(c) OVER (PARTITION BY acct) AS p
        FROM (SELECT acct, min5_bin, count(*) AS c FROM tr_wl WHERE min5_bin IS NOT NULL GROUP BY acct, min5_bin))
  GROUP BY acct
),
tr_feat AS (
  SELECT k.acct, k.label, k.is_unlabeled, CAST(coalesce(a.tx_cnt, 0) AS DOUBLE) AS tx_cnt,
       CAST(coalesce(a.in_cnt, 0) AS DOUBLE) AS in_cnt,
       CAST(coalesce(a.out_cnt, 0) AS DOUBLE) AS out_cnt,
       CAST(coalesce(a.amt_in_sum, 0) AS DOUBLE) AS amt_in_sum,
       CAST(coalesce(a.amt_out_sum, 0) AS DOUBLE) AS amt_out_sum,
       CAST(coalesce(a.amt_abs_mean, 0) AS DOUBLE) AS amt_abs_mean,
       CAST(coalesce(a.amt_abs_std, 0) AS DOUBLE) AS amt_abs_std,
       CAST(coalesce(a.amt_max, 0) AS DOUBLE) AS amt_max,
       CAST(coalesce(a.active_days, 0) AS DOUBLE) AS active_days,
       CAST(coalesce(cp.uniq_ctp, 0) AS DOUBLE) AS uniq_ctp,
       CAST(coalesce(a.self_ratio, 0) AS DOUBLE) AS self_ratio,
       CAST(coalesce(a.ourbank_ratio, 0) AS DOUBLE) AS ourbank_ratio,
       CAST(coalesce(a.night_ratio, 0) AS DOUBLE) AS night_ratio,
       CAST(coalesce(a.peak_ratio, 0) AS DOUBLE) AS peak_ratio,
       CAST(coalesce(coalesce(a.amt_in_sum, 0) - coalesce(a.amt_out_sum, 0), 0) AS DOUBLE) AS net_flow,
       CAST(coalesce(CASE WHEN coalesce(a.out_cnt, 0) = 0 THEN 0 ELSE a.in_cnt / a.out_cnt END, 0) AS DOUBLE) AS in_out_ratio,
       CAST(coalesce(a.chan_01, 0) AS DOUBLE) AS chan_01,
       CAST(coalesce(a.chan_02, 0) AS DOUBLE) AS chan_02,
       CAST(coalesce(a.chan_03, 0) AS DOUBLE) AS chan_03,
       CAST(coalesce(a.chan_04, 0) AS DOUBLE) AS chan_04,
       CAST(coalesce(a.chan_05, 0) AS DOUBLE) AS chan_05,
       CAST(coalesce(a.chan_06, 0) AS DOUBLE) AS chan_06,
       CAST(coalesce(a.chan_07, 0) AS DOUBLE) AS chan_07,
       CAST(coalesce(a.chan_99, 0) AS DOUBLE) AS chan_99,
       CAST(coalesce(a.chan_UNK, 0) AS DOUBLE) AS chan_UNK,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN a.chan_01 / a.tx_cnt END, 0) AS DOUBLE) AS chan_pct_chan_01,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN a.chan_02 / a.tx_cnt END, 0) AS DOUBLE) AS chan_pct_chan_02,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN a.chan_03 / a.tx_cnt END, 0) AS DOUBLE) AS chan_pct_chan_03,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN a.chan_04 / a.tx_cnt END, 0) AS DOUBLE) AS chan_pct_chan_04,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN a.chan_05 / a.tx_cnt END, 0) AS DOUBLE) AS chan_pct_chan_05,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN a.chan_06 / a.tx_cnt END, 0) AS DOUBLE) AS chan_pct_chan_06,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN a.chan_07 / a.tx_cnt END, 0) AS DOUBLE) AS chan_pct_chan_07,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN a.chan_99 / a.tx_cnt END, 0) AS DOUBLE) AS chan_pct_chan_99,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN a.chan_UNK / a.tx_cnt END, 0) AS DOUBLE) AS chan_pct_chan_UNK,
       CAST(coalesce(a.ccy_OTHER, 0) AS DOUBLE) AS ccy_OTHER,
       CAST(coalesce(a.ccy_TWD, 0) AS DOUBLE) AS ccy_TWD,
       CAST(coalesce(a.ccy_USD, 0) AS DOUBLE) AS ccy_USD,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN a.ccy_OTHER / a.tx_cnt END, 0) AS DOUBLE) AS ccy_pct_ccy_OTHER,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN a.ccy_TWD / a.tx_cnt END, 0) AS DOUBLE) AS ccy_pct_ccy_TWD,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN a.ccy_USD / a.tx_cnt END, 0) AS DOUBLE) AS ccy_pct_ccy_USD,
       CAST(coalesce(cp.ctp_entropy, 0) AS DOUBLE) AS ctp_entropy,
       CAST(coalesce(cp.ctp_herfindahl, 0) AS DOUBLE) AS ctp_herfindahl,
       CAST(coalesce(bp.bin5_cnt, 0) AS DOUBLE) AS bin5_cnt,
       CAST(coalesce(bp.bin5_top1_ratio, 0) AS DOUBLE) AS bin5_top1_ratio,
       CAST(coalesce(bp.bin5_entropy, 0) AS DOUBLE) AS bin5_entropy,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN -(CASE WHEN a.chan_01 > 0 THEN a.chan_01 / a.tx_cnt * ln(a.chan_01 / a.tx_cnt + 1e-12) ELSE 0 END + CASE WHEN a.chan_02 > 0 THEN a.chan_02 / a.tx_cnt * ln(a.chan_02 / a.tx_cnt + 1e-12) ELSE 0 END + CASE WHEN a.chan_03 > 0 THEN a.chan_03 / a.tx_cnt * ln(a.chan_03 / a.tx_cnt + 1e-12) ELSE 0 END + CASE WHEN a.chan_04 > 0 THEN a.chan_04 / a.tx_cnt * ln(a.chan_04 / a.tx_cnt + 1e-12) ELSE 0 END + CASE WHEN a.chan_05 > 0 THEN a.chan_05 / a.tx_cnt * ln(a.chan_05 / a.tx_cnt + 1e-12) ELSE 0 END + CASE WHEN a.chan_06 > 0 THEN a.chan_06 / a.tx_cnt * ln(a.chan_06 / a.tx_cnt + 1e-12) ELSE 0 END + CASE WHEN a.chan_07 > 0 THEN a.chan_07 / a.tx_cnt * ln(a.chan_07 / a.tx_cnt + 1e-12) ELSE 0 END + CASE WHEN a.chan_99 > 0 THEN a.chan_99 / a.tx_cnt * ln(a.chan_99 / a.tx_cnt + 1e-12) ELSE 0 END + CASE WHEN a.chan_UNK > 0 THEN a.chan_UNK / a.tx_cnt * ln(a.chan_UNK / a.tx_cnt + 1e-12) ELSE 0 END) ELSE 0 END, 0) AS DOUBLE) AS channel_type_entropy,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN greatest(a.chan_01, a.chan_02, a.chan_03, a.chan_04, a.chan_05, a.chan_06, a.chan_07, a.chan_99, a.chan_UNK) / a.tx_cnt ELSE 0 END, 0) AS DOUBLE) AS channel_type_top1,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN -(CASE WHEN a.ccy_OTHER > 0 THEN a.ccy_OTHER / a.tx_cnt * ln(a.ccy_OTHER / a.tx_cnt + 1e-12) ELSE 0 END + CASE WHEN a.ccy_TWD > 0 THEN a.ccy_TWD / a.tx_cnt * ln(a.ccy_TWD / a.tx_cnt + 1e-12) ELSE 0 END + CASE WHEN a.ccy_USD > 0 THEN a.ccy_USD / a.tx_cnt * ln(a.ccy_USD / a.tx_cnt + 1e-12) ELSE 0 END) ELSE 0 END, 0) AS DOUBLE) AS currency_bucket_entropy,
       CAST(coalesce(CASE WHEN a.tx_cnt > 0 THEN greatest(a.ccy_OTHER, a.ccy_TWD, a.ccy_USD) / a.tx_cnt ELSE 0 END, 0) AS DOUBLE) AS currency_bucket_top1
  FROM keys k LEFT JOIN tr_alg a USING (acct) LEFT JOIN tr_ctp cp USING (acct) LEFT JOIN tr_bin bp USING (acct)
)
SELECT acct, CAST(tx_cnt AS BIGINT) AS tx_cnt, CAST(in_cnt AS BIGINT) AS in_cnt, CAST(out_cnt AS BIGINT) AS out_cnt, amt_in_sum, amt_out_sum, amt_abs_mean, amt_abs_std, amt_max, CAST(active_days AS BIGINT) AS active_days, CAST(uniq_ctp AS BIGINT) AS uniq_ctp, self_ratio, ourbank_ratio, night_ratio, peak_ratio, net_flow, in_out_ratio FROM tr_feat
