-- Completed lines, orders, units and revenue per marketplace and order day; a reloaded line counts once.
WITH l AS (
  SELECT DISTINCT order_item_info, order_id, market_place, CAST(order_date AS DATE) AS order_day, quantity, order_total
  FROM order_lines WHERE order_status = 'Completed'
)
SELECT market_place, order_day, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(round(coalesce(sum(CAST(order_total AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS revenue
FROM l GROUP BY market_place, order_day
