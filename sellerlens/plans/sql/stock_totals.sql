-- Stock per base SKU sold in orders, by location; SKUs without stock rows are zero.
WITH w AS (
  SELECT DISTINCT nullif(regexp_replace(regexp_replace(regexp_replace(CASE WHEN trim(sku) = '' OR starts_with(trim(sku), 'amzn.gr.') THEN NULL ELSE trim(sku) END, '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]+$', ''), '') AS base_sku FROM order_lines
), s AS (
  SELECT sku, sum(CASE WHEN location = 'UK' THEN stock END) AS uk, sum(CASE WHEN location = 'US' THEN stock END) AS us,
         sum(CASE WHEN location = 'DE' THEN stock END) AS de, sum(stock) AS total FROM stock_levels GROUP BY sku
)
SELECT w.base_sku, CAST(coalesce(uk, 0) AS BIGINT) AS uk, CAST(coalesce(us, 0) AS BIGINT) AS us,
       CAST(coalesce(de, 0) AS BIGINT) AS de, CAST(coalesce(total, 0) AS BIGINT) AS total, s.sku IS NOT NULL AS in_stock_table
FROM w LEFT JOIN s ON s.sku = w.base_sku WHERE w.base_sku IS NOT NULL
