-- Per load batch and required column: rows, duplicate keys and nulls.
WITH b AS (
  SELECT CAST(synced_at AS DATE) AS batch_date, count(*) AS rows, count(DISTINCT order_item_info) AS distinct_keys, count(*) FILTER (WHERE order_id IS NULL) AS z_order_id, count(*) FILTER (WHERE sku IS NULL) AS z_sku, count(*) FILTER (WHERE order_date IS NULL) AS z_order_date, count(*) FILTER (WHERE quantity IS NULL) AS z_quantity, count(*) FILTER (WHERE item_price IS NULL) AS z_item_price
  FROM order_lines GROUP BY 1
)
SELECT batch_date, 'order_id' AS column_name, rows, distinct_keys, rows - distinct_keys AS duplicate_keys, z_order_id AS nulls FROM b
UNION ALL
SELECT batch_date, 'sku' AS column_name, rows, distinct_keys, rows - distinct_keys AS duplicate_keys, z_sku AS nulls FROM b
UNION ALL
SELECT batch_date, 'order_date' AS column_name, rows, distinct_keys, rows - distinct_keys AS duplicate_keys, z_order_date AS nulls FROM b
UNION ALL
SELECT batch_date, 'quantity' AS column_name, rows, distinct_keys, rows - distinct_keys AS duplicate_keys, z_quantity AS nulls FROM b
UNION ALL
SELECT batch_date, 'item_price' AS column_name, rows, distinct_keys, rows - distinct_keys AS duplicate_keys, z_item_price AS nulls FROM b
