-- Distinct cleaned ids to score, their multiplicity and whether the ledger knows them.
WITH
pred AS (
  SELECT acct, count(*) AS n_rows FROM (SELECT nullif(regexp_replace(acct, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS acct FROM acct_predict) WHERE acct IS NOT NULL GROUP BY acct
),
known AS (SELECT DISTINCT acct FROM (SELECT nullif(regexp_replace(from_acct, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS acct FROM acct_transaction UNION ALL SELECT nullif(regexp_replace(to_acct, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') FROM acct_transaction) WHERE acct IS NOT NULL)
SELECT p.acct, p.n_rows, CASE WHEN k.acct IS NULL THEN 0 ELSE 1 END AS in_ledger FROM pred p LEFT JOIN known k USING (acct)
