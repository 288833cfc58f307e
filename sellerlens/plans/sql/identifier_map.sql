-- Listing id to SKU pairs seen on order lines per channel.
WITH l AS (
  SELECT source AS channel, CASE source WHEN 1 THEN asin WHEN 2 THEN item_id WHEN 3 THEN product_id END AS ref_id,
         sku, order_item_info, order_date
  FROM order_lines WHERE source IN (1, 2, 3)
)
SELECT channel, ref_id, sku, count(DISTINCT order_item_info) AS lines, min(order_date) AS first_seen, max(order_date) AS last_seen
FROM l WHERE ref_id IS NOT NULL AND sku IS NOT NULL GROUP BY channel, ref_id, sku
