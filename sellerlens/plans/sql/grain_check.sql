-- Per order-level column, how many orders carry more than one distinct value.
WITH p AS (
  SELECT order_id, min(order_date) <> max(order_date) AS order_date, min(order_sub_source) <> max(order_sub_source) AS order_sub_source, min(market_place) <> max(market_place) AS market_place, min(order_status) <> max(order_status) AS order_status, min(user_name) <> max(user_name) AS user_name, min(fba_sales) <> max(fba_sales) AS fba_sales
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT 'order_date' AS column_name, count(*) AS groups, count(*) FILTER (WHERE coalesce(order_date, false)) AS varying_groups, count(*) FILTER (WHERE coalesce(order_date, false)) = 0 AS safe FROM p
UNION ALL
SELECT 'order_sub_source' AS column_name, count(*) AS groups, count(*) FILTER (WHERE coalesce(order_sub_source, false)) AS varying_groups, count(*) FILTER (WHERE coalesce(order_sub_source, false)) = 0 AS safe FROM p
UNION ALL
SELECT 'market_place' AS column_name, count(*) AS groups, count(*) FILTER (WHERE coalesce(market_place, false)) AS varying_groups, count(*) FILTER (WHERE coalesce(market_place, false)) = 0 AS safe FROM p
UNION ALL
SELECT 'order_status' AS column_name, count(*) AS groups, count(*) FILTER (WHERE coalesce(order_status, false)) AS varying_groups, count(*) FILTER (WHERE coalesce(order_status, false)) = 0 AS safe FROM p
UNION ALL
SELECT 'user_name' AS column_name, count(*) AS groups, count(*) FILTER (WHERE coalesce(user_name, false)) AS varying_groups, count(*) FILTER (WHERE coalesce(user_name, false)) = 0 AS safe FROM p
UNION ALL
SELECT 'fba_sales' AS column_name, count(*) AS groups, count(*) FILTER (WHERE coalesce(fba_sales, false)) AS varying_groups, count(*) FILTER (WHERE coalesce(fba_sales, false)) = 0 AS safe FROM p
