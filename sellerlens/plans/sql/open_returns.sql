-- Returns not yet closed by platform, status and currency.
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
)
SELECT platform, status, ccy, count(*) AS returns, CAST(round(coalesce(sum(CAST(refund AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS refund
FROM r WHERE status IS NOT NULL AND status <> 'CLOSED' GROUP BY platform, status, ccy
