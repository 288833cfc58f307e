-- Per Amazon ASIN: total and organic revenue, ad spend, total ACOS and blended ROAS.
WITH s AS (
  SELECT CAST(source AS INTEGER) AS channel, CASE source WHEN 1 THEN asin WHEN 2 THEN item_id WHEN 3 THEN product_id END AS ref_id, sum(CAST(order_total AS DECIMAL(38,10))) AS rev,
         count(DISTINCT order_id) AS orders
  FROM (SELECT DISTINCT * FROM order_lines WHERE order_status = 'Completed' AND order_date >= TIMESTAMP '2026-04-01 00:00:00' AND order_date < TIMESTAMP '2026-07-01 00:00:00' AND source IN (1, 2, 3))
  WHERE CASE source WHEN 1 THEN asin WHEN 2 THEN item_id WHEN 3 THEN product_id END IS NOT NULL GROUP BY 1, 2
), a AS (SELECT ref_id AS asin, sum(CAST(spend AS DECIMAL(38,10))) AS spend, sum(CAST(sales AS DECIMAL(38,10))) AS ad_sales, sum(impressions) AS pi, sum(clicks) AS pc, sum(orders) AS po FROM ad_daily WHERE source = 1 AND record_type = 'ad' AND date >= DATE '2026-04-01' AND date < DATE '2026-07-01' AND ref_id <> '0' GROUP BY 1), j AS (
  SELECT coalesce(s.ref_id, a.asin) AS asin, coalesce(rev, 0) AS rev, coalesce(ad_sales, 0) AS ad, coalesce(spend, 0) AS sp
  FROM (SELECT * FROM s WHERE channel = 1) s FULL JOIN a ON a.asin = s.ref_id
)
SELECT asin, CAST(rev AS DOUBLE) AS total_revenue, CAST(ad AS DOUBLE) AS ad_sales, CAST(rev - ad AS DOUBLE) AS organic_revenue,
       CAST(sp AS DOUBLE) AS spend, CASE WHEN (rev) = 0 THEN NULL ELSE CAST(round(CAST(100 * (sp) AS DECIMAL(38,10)) / (rev), 2) AS DOUBLE) END AS total_acos, CASE WHEN (sp) = 0 THEN NULL ELSE CAST(round(CAST(1 * (rev) AS DECIMAL(38,10)) / (sp), 2) AS DOUBLE) END AS blended_roas
FROM j
