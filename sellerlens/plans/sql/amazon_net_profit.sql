-- Net profit per Amazon order from revenue, channel fees and refund impact.
WITH w AS (SELECT order_id FROM order_lines WHERE order_status = 'Completed' AND order_date >= TIMESTAMP '2026-04-01 00:00:00' AND order_date < TIMESTAMP '2026-07-01 00:00:00' AND source = 1),
l AS (SELECT DISTINCT * FROM order_lines WHERE order_status = 'Completed' AND source = 1 AND order_id IN (SELECT order_id FROM w)), r AS (
  SELECT order_id, market_place, sum(CAST(order_total AS DECIMAL(38,10))) AS rev FROM l GROUP BY ALL
), f AS (
  SELECT order_id,
         sum(CASE WHEN event = 'ShipmentEventList' AND regexp_replace(charge_type, '_[0-9]+$', '') NOT IN ('Principal', 'ShippingCharge', 'Tax', 'ShippingTax')
                  THEN CAST(amount AS DECIMAL(38,10)) END) AS fees,
         sum(CASE WHEN event = 'RefundEventList' THEN CAST(amount AS DECIMAL(38,10)) END) AS refund
  FROM amazon_charges GROUP BY order_id
)
SELECT r.order_id, r.market_place, CAST(round(rev, 2) AS DECIMAL(18,2)) AS revenue,
       CAST(round(coalesce(fees, 0), 2) AS DECIMAL(18,2)) AS channel_fees,
       CAST(round(coalesce(refund, 0), 2) AS DECIMAL(18,2)) AS refund_impact,
       CAST(round(rev + coalesce(fees, 0) + coalesce(refund, 0), 2) AS DECIMAL(18,2)) AS net_profit
FROM r LEFT JOIN f ON f.order_id = r.order_id
