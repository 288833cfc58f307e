-- How current eBay returns resolve to SKUs through order lines.
WITH r AS (
  SELECT 'ebay' AS platform, 2 AS channel, id AS return_id, CAST(request_date AS DATE) AS request_date, order_id,
         CAST(item_id AS VARCHAR) AS item_id, CAST(NULL AS VARCHAR) AS sku, CAST(NULL AS VARCHAR) AS asin,
         reason AS reason_raw, reason, coalesce(seller_currency, 'UNSPECIFIED') AS ccy,
         seller_currency AS currency_raw, seller_refund_amount AS refund, return_qty AS qty,
         CAST(NULL AS DOUBLE) AS label_cost, market_place_code AS marketplace, sub_source AS store, status, comments
  FROM ebay_returns WHERE res_his_order = 0 AND request_date >= TIMESTAMP '2026-04-01 00:00:00'
), c AS (SELECT order_id, item_id, count(DISTINCT coalesce(sku, chr(1) || 'null')) AS n FROM order_lines GROUP BY order_id, item_id
), g AS (
  SELECT ccy, CASE WHEN coalesce(n, 0) = 1 THEN 'one' WHEN coalesce(n, 0) > 1 THEN 'several' ELSE 'none' END AS match,
         count(*) AS returns, CAST(round(coalesce(sum(CAST(refund AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS refund
  FROM r LEFT JOIN c USING (order_id, item_id) GROUP BY ALL
)
SELECT ccy, match, returns, CAST(CASE WHEN (sum(returns) OVER (PARTITION BY ccy)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (returns) + (sum(returns) OVER (PARTITION BY ccy))) // (2 * (sum(returns) OVER (PARTITION BY ccy)))) / 10.0 END AS DOUBLE) AS share_pct, refund FROM g
