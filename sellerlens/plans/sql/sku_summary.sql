-- Amazon returns per currency, SKU and ASIN with the commonest reason and marketplace.
WITH r AS (
  SELECT 'amazon' AS platform, 1 AS channel, id AS return_id, request_date, order_id,
         CAST(item_id AS VARCHAR) AS item_id, sku, asin, reason AS reason_raw,
         regexp_replace(reason, '^CR-', '') AS reason, coalesce(currency, 'UNSPECIFIED') AS ccy,
         currency AS currency_raw, refunded_amount AS refund, CAST(qty AS DOUBLE) AS qty, label_cost,
         market_place AS marketplace, sub_source AS store, status, comments
  FROM amazon_returns
  WHERE request_date >= DATE '2026-04-01'
), k AS (
  SELECT * FROM r WHERE sku IS NOT NULL
), g AS (
  SELECT ccy, sku, asin, count(*) AS return_count, CAST(round(coalesce(sum(CAST(refund AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS total_refunded,
         CAST(sum(coalesce(qty, 0)) AS BIGINT) AS units, max(request_date) AS last_return
  FROM k GROUP BY ccy, sku, asin
), rr AS (
  SELECT ccy, sku, asin, reason, row_number() OVER (PARTITION BY ccy, sku, asin
         ORDER BY count(*) DESC, reason IS NULL, reason) AS rn
  FROM k GROUP BY ccy, sku, asin, reason
), mm AS (
  SELECT ccy, sku, asin, marketplace, row_number() OVER (PARTITION BY ccy, sku, asin
         ORDER BY count(*) DESC, marketplace) AS rn
  FROM k WHERE marketplace IS NOT NULL GROUP BY ccy, sku, asin, marketplace
)
SELECT g.ccy, g.sku, g.asin, g.return_count, g.total_refunded, rr.reason AS top_reason, g.units,
       mm.marketplace, g.last_return
FROM g
LEFT JOIN rr ON rr.rn = 1 AND rr.ccy = g.ccy AND rr.sku = g.sku AND rr.asin IS NOT DISTINCT FROM g.asin
LEFT JOIN mm ON mm.rn = 1 AND mm.ccy = g.ccy AND mm.sku = g.sku AND mm.asin IS NOT DISTINCT FROM g.asin
