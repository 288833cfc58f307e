-- Canonical returns: every Amazon return and every current eBay return.
WITH r AS (
  SELECT 'amazon' AS platform, 1 AS channel, id AS return_id, request_date, order_id,
         CAST(item_id AS VARCHAR) AS item_id, sku, asin, reason AS reason_raw,
         regexp_replace(reason, '^CR-', '') AS reason, coalesce(currency, 'UNSPECIFIED') AS ccy,
         currency AS currency_raw, refunded_amount AS refund, CAST(qty AS DOUBLE) AS qty, label_cost,
         market_place AS marketplace, sub_source AS store, status, comments
  FROM amazon_returns
  UNION ALL
  SELECT 'ebay' AS platform, 2 AS channel, id AS return_id, CAST(request_date AS DATE) AS request_date, order_id,
         CAST(item_id AS VARCHAR) AS item_id, CAST(NULL AS VARCHAR) AS sku, CAST(NULL AS VARCHAR) AS asin,
         reason AS reason_raw, reason, coalesce(seller_currency, 'UNSPECIFIED') AS ccy,
         seller_currency AS currency_raw, seller_refund_amount AS refund, return_qty AS qty,
         CAST(NULL AS DOUBLE) AS label_cost, market_place_code AS marketplace, sub_source AS store, status, comments
  FROM ebay_returns WHERE res_his_order = 0
)
SELECT CAST(channel AS INTEGER) AS channel, return_id, request_date, order_id, item_id, sku, asin, reason_raw, reason, ccy,
       CAST(round(CAST(refund AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS refund,
       CAST(round(CAST(qty AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS qty,
       CAST(round(CAST(label_cost AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS label_cost,
       marketplace, CAST(store AS BIGINT) AS store, status, comments
FROM r
