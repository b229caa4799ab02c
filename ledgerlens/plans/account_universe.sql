-- Every cleaned account id with its payer and payee row counts.
WITH
ends AS (SELECT nullif(regexp_replace(from_acct, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS acct, 1 AS p, 0 AS q FROM acct_transaction UNION ALL SELECT nullif(regexp_replace(to_acct, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), 0, 1 FROM acct_transaction)
SELECT acct, CAST(sum(p) AS BIGINT) AS as_payer, CAST(sum(q) AS BIGINT) AS as_payee FROM ends WHERE acct IS NOT NULL GROUP BY acct
