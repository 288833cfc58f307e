-- Compare the Amazon SKU report as of 2026-06-01 with the one as of 2026-07-01.
WITH o0 AS (
WITH r AS (
  SELECT 'amazon' AS platform, 1 AS channel, id AS return_id, request_date, order_id,
         CAST(item_id AS VARCHAR) AS item_id, sku, asin, reason AS reason_raw,
         regexp_replace(reason, '^CR-', '') AS reason, coalesce(currency, 'UNSPECIFIED') AS ccy,
         currency AS currency_raw, refunded_amount AS refund, CAST(qty AS DOUBLE) AS qty, label_cost,
         market_place AS marketplace, sub_source AS store, status, comments
  FROM amazon_returns
  WHERE request_date >= DATE '2026-03-01'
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
), n0 AS (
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
), o AS (SELECT *, CAST(row_number() OVER (PARTITION BY ccy ORDER BY total_refunded DESC, return_count DESC, sku, asin NULLS LAST) AS INTEGER) AS rk FROM o0
), n AS (SELECT *, CAST(row_number() OVER (PARTITION BY ccy ORDER BY total_refunded DESC, return_count DESC, sku, asin NULLS LAST) AS INTEGER) AS rk FROM n0
), j AS (
  SELECT CASE WHEN o.sku IS NOT NULL THEN o.ccy ELSE n.ccy END AS ccy, CASE WHEN o.sku IS NOT NULL THEN o.sku ELSE n.sku END AS sku,
         CASE WHEN o.sku IS NOT NULL THEN o.asin ELSE n.asin END AS asin,
         o.sku IS NOT NULL AS in_old, n.sku IS NOT NULL AS in_new, concat_ws(',', CASE WHEN o.return_count IS DISTINCT FROM n.return_count THEN 'return_count' END, CASE WHEN o.total_refunded IS DISTINCT FROM n.total_refunded THEN 'total_refunded' END, CASE WHEN o.top_reason IS DISTINCT FROM n.top_reason THEN 'top_reason' END, CASE WHEN o.units IS DISTINCT FROM n.units THEN 'units' END, CASE WHEN o.marketplace IS DISTINCT FROM n.marketplace THEN 'marketplace' END, CASE WHEN o.last_return IS DISTINCT FROM n.last_return THEN 'last_return' END) AS changed, o.rk AS old_rank, n.rk AS new_rank
  FROM o FULL JOIN n ON o.ccy = n.ccy AND o.sku = n.sku AND o.asin IS NOT DISTINCT FROM n.asin
)
SELECT ccy, sku, asin, CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' WHEN changed <> '' THEN 'changed' ELSE 'same' END AS status,
       CASE WHEN in_old AND in_new AND changed <> '' THEN changed ELSE '' END AS changed_columns, old_rank, new_rank,
       CAST(old_rank - new_rank AS INTEGER) AS rank_move
FROM j
