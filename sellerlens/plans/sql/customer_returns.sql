WITH own AS (
  SELECT order_id, lower(trim(arg_min(coalesce(customer_email, ''), id), ' ')) AS customer
  FROM order_records WHERE kind = 'shipments' AND order_id IS NOT NULL GROUP BY order_id
), back AS (
  SELECT order_id, request_date AS d FROM amazon_returns
  UNION ALL SELECT order_id, CAST(request_date AS DATE) FROM ebay_returns WHERE res_his_order = 0
  UNION ALL SELECT order_id, CAST(date AS DATE) FROM order_records WHERE kind = 'shopify_returns'
)
SELECT customer, count(*) AS orders, count(*) FILTER (order_id IN (SELECT order_id FROM back WHERE order_id IS NOT NULL)) AS returned_orders,
       returned_orders / orders AS return_share, max((SELECT max(d) FROM back WHERE back.order_id = own.order_id)) AS last_return
FROM own
WHERE customer <> '' AND order_id IN (SELECT order_id FROM order_lines WHERE order_status = 'Completed' AND order_id IS NOT NULL)
GROUP BY customer
