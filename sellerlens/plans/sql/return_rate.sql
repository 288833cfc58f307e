-- Order-level return rate per channel and SKU over the 90 days before 2026-07-01.
WITH s AS (
  SELECT CAST(source AS INTEGER) AS channel, order_id, sku FROM order_lines
  WHERE source IN (1, 2) AND order_status = 'Completed' AND sku IS NOT NULL
    AND order_date >= TIMESTAMP '2026-04-02 00:00:00' AND order_date < TIMESTAMP '2026-07-01 00:00:00'
), ret AS (
  SELECT DISTINCT 1 AS channel, order_id FROM amazon_returns
  UNION SELECT DISTINCT 2, order_id FROM ebay_returns WHERE res_his_order = 0
), g AS (
  SELECT s.channel, s.sku, count(DISTINCT s.order_id) AS orders,
         count(DISTINCT CASE WHEN ret.order_id IS NOT NULL THEN s.order_id END) AS returned_orders
  FROM s LEFT JOIN ret ON ret.channel = s.channel AND ret.order_id = s.order_id GROUP BY s.channel, s.sku
)
SELECT channel, sku, orders, returned_orders, CAST(CASE WHEN (orders) = 0 THEN NULL ELSE sign(100 * (returned_orders)) * sign(orders) * ((2 * 100 * 100 * abs(returned_orders) + abs(orders)) // (2 * abs(orders))) / 100.0 END AS DOUBLE) AS return_rate FROM g
