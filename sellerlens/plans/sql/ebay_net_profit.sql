-- Net profit per eBay order.
WITH w AS (SELECT order_id FROM order_lines WHERE order_status = 'Completed' AND order_date >= TIMESTAMP '2026-04-01 00:00:00' AND order_date < TIMESTAMP '2026-07-01 00:00:00' AND source = 2),
l AS (SELECT DISTINCT * FROM order_lines WHERE order_status = 'Completed' AND source = 2 AND order_id IN (SELECT order_id FROM w)), r AS (
  SELECT order_id, sum(CAST(order_total AS DECIMAL(38,10))) AS rev FROM l GROUP BY order_id
), f AS (
  SELECT order_id,
         sum(CASE WHEN transaction_type = 'SALE' THEN CAST(coalesce(fee, 0) AS DECIMAL(38,10)) END) AS sale,
         sum(CASE WHEN transaction_type = 'NON_SALE_CHARGE' AND fee_type IN ('AD_FEE', 'PREMIUM_AD_FEES') THEN
                  CASE booking_entry WHEN 'DEBIT' THEN CAST(coalesce(fee, 0) AS DECIMAL(38,10))
                                     WHEN 'CREDIT' THEN -CAST(coalesce(fee, 0) AS DECIMAL(38,10)) END END) AS ad,
         sum(CASE WHEN transaction_type = 'REFUND' THEN CAST(coalesce(fee, 0) AS DECIMAL(38,10)) END) AS ref
  FROM ebay_fees GROUP BY order_id
)
SELECT r.order_id, CAST(round(rev, 2) AS DECIMAL(18,2)) AS revenue, CAST(round(coalesce(sale, 0), 2) AS DECIMAL(18,2)) AS sale_fees,
       CAST(round(coalesce(ad, 0), 2) AS DECIMAL(18,2)) AS ad_fees, CAST(round(coalesce(ref, 0), 2) AS DECIMAL(18,2)) AS refund_reversals,
       CAST(round(rev - coalesce(sale, 0) - coalesce(ad, 0) + coalesce(ref, 0), 2) AS DECIMAL(18,2)) AS net_profit
FROM r LEFT JOIN f ON f.order_id = r.order_id
