-- The ten most returned Amazon SKUs per currency.
WITH r AS (
  SELECT 'amazon' AS platform, 1 AS channel, id AS return_id, request_date, order_id,
         CAST(item_id AS VARCHAR) AS item_id, sku, asin, reason AS reason_raw,
         regexp_replace(reason, '^CR-', '') AS reason, coalesce(currency, 'UNSPECIFIED') AS ccy,
         currency AS currency_raw, refunded_amount AS refund, CAST(qty AS DOUBLE) AS qty, label_cost,
         market_place AS marketplace, sub_source AS store, status, comments
  FROM amazon_returns
  WHERE request_date >= DATE '2026-04-01'
), g AS (
  SELECT ccy, sku, count(*) AS returns, CAST(round(coalesce(sum(CAST(refund AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS refund FROM r WHERE sku IS NOT NULL GROUP BY ccy, sku
), k AS (
  SELECT *, row_number() OVER (PARTITION BY ccy ORDER BY returns DESC, refund DESC, sku) AS rk FROM g
)
SELECT ccy, CAST(rk AS INTEGER) AS rank, sku, returns, refund FROM k WHERE rk <= 10
