-- Days of stock cover per inventory SKU over June 2026 completed units.
WITH l AS (
  SELECT DISTINCT * FROM order_lines WHERE order_status = 'Completed'
    AND order_date >= TIMESTAMP '2026-06-01 00:00:00' AND order_date < TIMESTAMP '2026-07-01 00:00:00'
), u AS (
  SELECT nullif(regexp_replace(regexp_replace(regexp_replace(CASE WHEN trim(sku) = '' OR starts_with(trim(sku), 'amzn.gr.') THEN NULL ELSE trim(sku) END, '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]+$', ''), '') AS sku, sum(quantity) AS units FROM l GROUP BY 1
), s AS (SELECT sku, CAST(sum(stock) AS BIGINT) AS stock FROM stock_levels GROUP BY sku)
SELECT s.sku, s.stock, CAST(coalesce(u.units, 0) AS BIGINT) AS units, coalesce(u.units, 0) / 30.0 AS avg_daily,
       CASE WHEN coalesce(u.units, 0) > 0 THEN CAST(round(CAST(s.stock AS DECIMAL(38,10)) * 30 / u.units, 1) AS DOUBLE) END AS days_of_cover
FROM s LEFT JOIN u ON u.sku = s.sku
