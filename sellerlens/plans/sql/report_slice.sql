-- First page of the GBP SKU report matching 'hx', by return count.
WITH r AS (
  SELECT 'amazon' AS platform, 1 AS channel, id AS return_id, request_date, order_id,
         CAST(item_id AS VARCHAR) AS item_id, sku, asin, reason AS reason_raw,
         regexp_replace(reason, '^CR-', '') AS reason, coalesce(currency, 'UNSPECIFIED') AS ccy,
         currency AS currency_raw, refunded_amount AS refund, CAST(qty AS DOUBLE) AS qty, label_cost,
         market_place AS marketplace, sub_source AS store, status, comments
  FROM amazon_returns
  WHERE request_date >= DATE '2026-04-01'
), g AS (
  SELECT ccy, sku, asin, count(*) AS return_count, CAST(round(coalesce(sum(CAST(refund AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS total_refunded
  FROM r WHERE sku IS NOT NULL GROUP BY ccy, sku, asin
), k AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_refunded DESC, return_count DESC, sku, asin NULLS LAST) AS INTEGER) AS default_rank
  FROM g WHERE ccy = 'GBP'
), f AS (
  SELECT *, default_rank <= 3 AS top3 FROM k
  WHERE (contains(lower(sku), 'hx') OR coalesce(contains(lower(asin), 'hx'), false)) AND total_refunded >= 0
)
SELECT CAST(row_number() OVER (ORDER BY return_count DESC, default_rank) AS INTEGER) AS position,
       sku, asin, return_count, total_refunded, default_rank, top3
FROM f ORDER BY return_count DESC, default_rank LIMIT 25
