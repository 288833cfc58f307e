-- Per Amazon base SKU: revenue, allocated fees, ad spend, net profit and days of stock.
WITH whole AS (SELECT DISTINCT * FROM order_lines WHERE order_status = 'Completed' AND source = 1), l0 AS (
  SELECT *, CASE WHEN sum(order_total) OVER (PARTITION BY order_id) <> 0 THEN coalesce(order_total, 0) / sum(order_total) OVER (PARTITION BY order_id)
                 ELSE 1.0 / count(*) OVER (PARTITION BY order_id) END AS share
  FROM whole QUALIFY order_date >= TIMESTAMP '2026-04-01 00:00:00' AND order_date < TIMESTAMP '2026-07-01 00:00:00'
), l AS (
  SELECT *, nullif(regexp_replace(regexp_replace(regexp_replace(CASE WHEN trim(sku) = '' OR starts_with(trim(sku), 'amzn.gr.') THEN NULL ELSE trim(sku) END, '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]+$', ''), '') AS base_sku
  FROM l0
), f AS (
  SELECT order_id, sum(CASE WHEN event = 'ShipmentEventList' AND regexp_replace(charge_type, '_[0-9]+$', '') NOT IN ('Principal', 'ShippingCharge', 'Tax', 'ShippingTax')
                  THEN CAST(amount AS DECIMAL(38,10)) END) AS fees
  FROM amazon_charges GROUP BY order_id
), b AS (
  SELECT base_sku, sum(CAST(order_total AS DECIMAL(38,10))) AS rev, CAST(sum(quantity) AS BIGINT) AS units,
         sum(CAST(f.fees AS DOUBLE) * CAST(share AS DOUBLE)) AS fee
  FROM l LEFT JOIN f USING (order_id) WHERE base_sku IS NOT NULL GROUP BY base_sku
), a AS (
  SELECT nullif(regexp_replace(regexp_replace(regexp_replace(CASE WHEN trim(sku) = '' OR starts_with(trim(sku), 'amzn.gr.') THEN NULL ELSE trim(sku) END, '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]+$', ''), '') AS base_sku, sum(CAST(spend AS DECIMAL(38,10))) AS spend FROM ad_daily
  WHERE source = 1 AND record_type = 'ad' AND date >= DATE '2026-04-01' AND date < DATE '2026-07-01' GROUP BY 1
), s AS (
  SELECT sku AS base_sku, sum(stock) AS stock FROM stock_levels GROUP BY sku
), j AS (
  SELECT coalesce(b.base_sku, a.base_sku) AS base_sku, coalesce(rev, 0) AS rev, coalesce(units, 0) AS units,
         coalesce(fee, 0) AS fee, coalesce(spend, 0) AS spend
  FROM b FULL JOIN a ON a.base_sku = b.base_sku WHERE coalesce(b.base_sku, a.base_sku) IS NOT NULL
)
SELECT j.base_sku, CAST(rev AS DOUBLE) AS revenue, CAST(units AS BIGINT) AS units, CAST(fee AS DOUBLE) AS fees,
       CAST(spend AS DOUBLE) AS ad_spend, CAST(rev AS DOUBLE) + fee - CAST(spend AS DOUBLE) AS net_profit,
       CAST(coalesce(s.stock, 0) AS BIGINT) AS stock,
       CASE WHEN units > 0 THEN round(CAST(coalesce(s.stock, 0) AS DECIMAL(38,10)) * 91 / units, 1) END AS days_of_stock
FROM j LEFT JOIN s ON s.base_sku = j.base_sku
