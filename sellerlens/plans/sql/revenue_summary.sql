-- Completed revenue, units, lines and orders per channel, marketplace and store.
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE order_status = 'Completed' AND order_date >= TIMESTAMP '2026-04-01 00:00:00' AND order_date < TIMESTAMP '2026-07-01 00:00:00')
SELECT source, market_place, order_sub_source, CAST(round(sum(CAST(order_total AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_item_info) AS lines, count(DISTINCT order_id) AS orders
FROM l GROUP BY ALL
