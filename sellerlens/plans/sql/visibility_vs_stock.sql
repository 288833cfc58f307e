-- The 20 most visible Amazon UK listings by organic impressions, with UK stock.
WITH t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ref_id, date, sub_source ORDER BY id) AS rn FROM traffic_daily
   WHERE which_channel = 1 AND market_place = 'Amazon.co.uk' AND date >= DATE '2026-04-01' AND date < DATE '2026-07-01') WHERE rn = 1
), top AS (
  SELECT ref_id, CAST(sum(impression) AS BIGINT) AS impressions, CAST(sum(click) AS BIGINT) AS clicks FROM t GROUP BY ref_id
  ORDER BY impressions DESC, ref_id LIMIT 20
), l AS (
  SELECT DISTINCT ref_id, nullif(regexp_replace(regexp_replace(regexp_replace(CASE WHEN trim(CASE WHEN trim(mapped_sku) IS NULL OR trim(mapped_sku) = '' THEN sku ELSE trim(mapped_sku) END) = '' OR starts_with(trim(CASE WHEN trim(mapped_sku) IS NULL OR trim(mapped_sku) = '' THEN sku ELSE trim(mapped_sku) END), 'amzn.gr.') THEN NULL ELSE trim(CASE WHEN trim(mapped_sku) IS NULL OR trim(mapped_sku) = '' THEN sku ELSE trim(mapped_sku) END) END, '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]+$', ''), '') AS base_sku
  FROM listings WHERE which_channel = 1 AND market_place = 'Amazon.co.uk' AND wrong_sku = 0 AND is_parent = 0
), uk AS (SELECT sku, sum(stock) AS stock FROM stock_levels WHERE location = 'UK' GROUP BY sku
), per AS (
  SELECT l.ref_id, array_to_string(list_sort(list(l.base_sku)), ',') AS skus, sum(uk.stock) AS stock
  FROM l LEFT JOIN uk ON uk.sku = l.base_sku WHERE l.base_sku IS NOT NULL GROUP BY l.ref_id
)
SELECT top.ref_id, impressions, clicks, per.skus, CAST(coalesce(per.stock, 0) AS BIGINT) AS stock FROM top LEFT JOIN per USING (ref_id)
