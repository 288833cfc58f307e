-- Order lines behind each message that names an order.
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY id) AS rn FROM buyer_messages WHERE order_id IS NOT NULL) WHERE rn = 1), l AS (
  SELECT DISTINCT order_id, order_item_info, sku, asin, order_status, order_total FROM order_lines
)
SELECT m.message_id, m.order_id, l.order_item_info, l.sku, l.asin, l.order_status, l.order_total,
       coalesce(l.asin = m.asin, false) AS asin_match
FROM m LEFT JOIN l ON l.order_id = m.order_id
