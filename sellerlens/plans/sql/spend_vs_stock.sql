-- Top 20 Amazon ASINs by ad spend with base SKUs and UK stock.
WITH sb AS (
  SELECT parent_id FROM (
    SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY snapshot_date DESC, ppc_etl_id DESC) AS rn
    FROM ad_entities WHERE record_main_type = 'campaign' AND source = 1) WHERE rn = 1 AND record_subtype = 'SB'
), a AS (
  SELECT * FROM ad_daily WHERE source = 1 AND record_type = 'ad' AND date >= DATE '2026-04-01' AND date < DATE '2026-07-01'
    AND parent_id NOT IN (SELECT parent_id FROM sb)
    AND ref_id IS NOT NULL AND ref_id <> '0' AND sku IS NOT NULL AND sku <> '0' AND NOT starts_with(sku, 'amzn.gr.')
), p AS (
  SELECT ref_id, nullif(regexp_replace(regexp_replace(regexp_replace(CASE WHEN trim(sku) = '' OR starts_with(trim(sku), 'amzn.gr.') THEN NULL ELSE trim(sku) END, '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]+$', ''), '') AS base_sku, sum(CAST(spend AS DECIMAL(38,10))) AS sp FROM a GROUP BY 1, 2
), uk AS (SELECT sku, sum(stock) AS stock FROM stock_levels WHERE location = 'UK' GROUP BY sku
), g AS (
  SELECT p.ref_id, CAST(round(sum(sp), 2) AS DECIMAL(18,2)) AS spend,
         array_to_string(list_sort(list(DISTINCT p.base_sku) FILTER (WHERE p.base_sku IS NOT NULL)), ',') AS skus,
         CAST(coalesce(sum(uk.stock), 0) AS BIGINT) AS stock,
         CAST(count(*) FILTER (WHERE p.base_sku IS NOT NULL AND p.base_sku NOT IN (SELECT sku FROM stock_levels)) AS INTEGER) AS unverified
  FROM p LEFT JOIN uk ON uk.sku = p.base_sku GROUP BY p.ref_id
)
SELECT * FROM g ORDER BY spend DESC, ref_id LIMIT 20
