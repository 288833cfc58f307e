-- The July Amazon SKU report upserted onto the June one by (ccy, sku, asin), nulls equal.
WITH src AS (
  SELECT coalesce(currency, 'UNSPECIFIED') AS ccy, sku, asin, request_date, refunded_amount
  FROM amazon_returns WHERE sku IS NOT NULL
), t AS (
  SELECT ccy, sku, asin, count(*) AS return_count,
         CAST(round(coalesce(sum(CAST(refunded_amount AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS total_refunded
  FROM src WHERE request_date >= DATE '2026-03-01' GROUP BY ccy, sku, asin
), u AS (
  SELECT ccy, sku, asin, count(*) AS return_count,
         CAST(round(coalesce(sum(CAST(refunded_amount AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS total_refunded
  FROM src WHERE request_date >= DATE '2026-04-01' GROUP BY ccy, sku, asin
)
SELECT coalesce(t.ccy, u.ccy) AS ccy,
       CASE WHEN t.ccy IS NOT NULL THEN t.sku ELSE u.sku END AS sku,
       CASE WHEN t.ccy IS NOT NULL THEN t.asin ELSE u.asin END AS asin,
       CASE WHEN u.ccy IS NOT NULL THEN u.return_count ELSE t.return_count END AS return_count,
       CASE WHEN u.ccy IS NOT NULL THEN u.total_refunded ELSE t.total_refunded END AS total_refunded,
       CASE WHEN t.ccy IS NOT NULL THEN TIMESTAMP '2026-06-01 06:00:00' ELSE TIMESTAMP '2026-07-01 06:00:00' END AS created_at,
       CASE WHEN u.ccy IS NOT NULL THEN TIMESTAMP '2026-07-01 06:00:00' ELSE TIMESTAMP '2026-06-01 06:00:00' END AS updated_at,
       t.ccy IS NULL AS inserted
FROM t FULL JOIN u ON t.ccy = u.ccy AND t.sku IS NOT DISTINCT FROM u.sku AND t.asin IS NOT DISTINCT FROM u.asin
