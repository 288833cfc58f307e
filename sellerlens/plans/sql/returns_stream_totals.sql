-- All-time returns, refund, units and latest date per platform, currency and reason (current eBay rows only).
WITH r AS (
  SELECT 'amazon' AS platform, coalesce(currency, 'UNSPECIFIED') AS ccy, regexp_replace(reason, '^CR-', '') AS reason,
         refunded_amount AS refund, CAST(qty AS DOUBLE) AS qty, request_date
  FROM amazon_returns
  UNION ALL
  SELECT 'ebay' AS platform, coalesce(seller_currency, 'UNSPECIFIED') AS ccy, reason,
         seller_refund_amount AS refund, return_qty AS qty, CAST(request_date AS DATE) AS request_date
  FROM ebay_returns WHERE res_his_order = 0
)
SELECT platform, ccy, reason, count(*) AS returns,
       CAST(round(coalesce(sum(CAST(refund AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS refund,
       CAST(sum(coalesce(qty, 0)) AS DOUBLE) AS units, max(request_date) AS last_return
FROM r GROUP BY platform, ccy, reason
