-- Row counts of the four main returns reports against their floors.
WITH rs AS (
WITH r AS (
  SELECT 'amazon' AS platform, 1 AS channel, id AS return_id, request_date, order_id,
         CAST(item_id AS VARCHAR) AS item_id, sku, asin, reason AS reason_raw,
         regexp_replace(reason, '^CR-', '') AS reason, coalesce(currency, 'UNSPECIFIED') AS ccy,
         currency AS currency_raw, refunded_amount AS refund, CAST(qty AS DOUBLE) AS qty, label_cost,
         market_place AS marketplace, sub_source AS store, status, comments
  FROM amazon_returns
  WHERE request_date >= DATE '2026-04-01'
  UNION ALL
  SELECT 'ebay' AS platform, 2 AS channel, id AS return_id, CAST(request_date AS DATE) AS request_date, order_id,
         CAST(item_id AS VARCHAR) AS item_id, CAST(NULL AS VARCHAR) AS sku, CAST(NULL AS VARCHAR) AS asin,
         reason AS reason_raw, reason, coalesce(seller_currency, 'UNSPECIFIED') AS ccy,
         seller_currency AS currency_raw, seller_refund_amount AS refund, return_qty AS qty,
         CAST(NULL AS DOUBLE) AS label_cost, market_place_code AS marketplace, sub_source AS store, status, comments
  FROM ebay_returns WHERE res_his_order = 0 AND request_date >= TIMESTAMP '2026-04-01 00:00:00'
), g AS (
  SELECT platform, ccy, reason, count(*) AS return_count, CAST(round(coalesce(sum(CAST(refund AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS total_refunded,
         CAST(sum(coalesce(qty, 0)) AS BIGINT) AS units, max(request_date) AS last_return
  FROM r GROUP BY platform, ccy, reason
)
SELECT platform, ccy, reason, return_count,
       CAST(CASE WHEN (sum(return_count) OVER (PARTITION BY platform, ccy)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (return_count) + (sum(return_count) OVER (PARTITION BY platform, ccy))) // (2 * (sum(return_count) OVER (PARTITION BY platform, ccy)))) / 10.0 END AS DECIMAL(5,1)) AS pct_of_count,
       total_refunded, units, last_return
FROM g
), ss AS (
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
), es AS (
WITH r AS (
  SELECT 'ebay' AS platform, 2 AS channel, id AS return_id, CAST(request_date AS DATE) AS request_date, order_id,
         CAST(item_id AS VARCHAR) AS item_id, CAST(NULL AS VARCHAR) AS sku, CAST(NULL AS VARCHAR) AS asin,
         reason AS reason_raw, reason, coalesce(seller_currency, 'UNSPECIFIED') AS ccy,
         seller_currency AS currency_raw, seller_refund_amount AS refund, return_qty AS qty,
         CAST(NULL AS DOUBLE) AS label_cost, market_place_code AS marketplace, sub_source AS store, status, comments
  FROM ebay_returns WHERE res_his_order = 0 AND request_date >= TIMESTAMP '2026-04-01 00:00:00'
), c AS (
  SELECT DISTINCT l.order_id, l.item_id, l.sku FROM order_lines l
  WHERE EXISTS (SELECT 1 FROM r WHERE r.order_id = l.order_id AND r.item_id = l.item_id)
), n AS (
  SELECT order_id, item_id, count(*) AS n_skus FROM c GROUP BY order_id, item_id
), alloc AS (
  SELECT r.return_id, r.ccy, r.reason, r.marketplace, r.request_date,
         CASE WHEN n.n_skus IS NULL OR c.sku IS NULL THEN '(UNATTRIBUTED — no matching order line)' ELSE c.sku END AS sku,
         CAST(coalesce(n.n_skus, 0) AS BIGINT) AS n_skus,
         coalesce(r.refund, 0) / greatest(coalesce(n.n_skus, 0), 1) AS alloc_refund,
         coalesce(r.qty, 0) / greatest(coalesce(n.n_skus, 0), 1) AS alloc_units
  FROM r LEFT JOIN c ON c.order_id = r.order_id AND c.item_id = r.item_id
         LEFT JOIN n ON n.order_id = r.order_id AND n.item_id = r.item_id
), g AS (
  SELECT ccy, sku, count(DISTINCT return_id) AS return_count,
         CAST(round(sum(CAST(alloc_refund AS DECIMAL(38,10))), 2) AS DECIMAL(18,2)) AS total_refunded,
         CAST(round(sum(CAST(alloc_units AS DECIMAL(38,10))), 1) AS DECIMAL(18,1)) AS units,
         max(request_date) AS last_return
  FROM alloc GROUP BY ccy, sku
), rr AS (
  SELECT ccy, sku, reason, row_number() OVER (PARTITION BY ccy, sku ORDER BY count(*) DESC, reason IS NULL, reason) AS rn
  FROM alloc GROUP BY ccy, sku, reason
), mm AS (
  SELECT ccy, sku, marketplace, row_number() OVER (PARTITION BY ccy, sku ORDER BY count(*) DESC, marketplace) AS rn
  FROM alloc WHERE marketplace IS NOT NULL GROUP BY ccy, sku, marketplace
)
SELECT g.ccy, g.sku, g.return_count, g.total_refunded, rr.reason AS top_reason, g.units, mm.marketplace, g.last_return
FROM g LEFT JOIN rr ON rr.rn = 1 AND rr.ccy = g.ccy AND rr.sku = g.sku
       LEFT JOIN mm ON mm.rn = 1 AND mm.ccy = g.ccy AND mm.sku = g.sku
), c AS (
  SELECT platform || '_reasons' AS report, count(*) AS rows FROM rs GROUP BY platform
  UNION ALL SELECT 'amazon_skus', count(*) FROM ss
  UNION ALL SELECT 'ebay_skus', count(*) FROM es
), f AS (
  SELECT * FROM (VALUES ('amazon_reasons', 40), ('ebay_reasons', 20), ('amazon_skus', 900), ('ebay_skus', 250)) AS v(report, floor)
)
SELECT f.report, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, CAST(f.floor AS BIGINT) AS floor,
       coalesce(c.rows, 0) > 0 AND coalesce(c.rows, 0) >= f.floor AS passes
FROM f LEFT JOIN c USING (report)
