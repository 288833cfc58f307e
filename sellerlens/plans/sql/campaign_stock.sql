-- Every Amazon campaign's advertised SKUs with inventory SKU and UK stock.
WITH c AS (
  SELECT DISTINCT parent_id AS campaign_id, sku FROM ad_daily WHERE source = 1 AND record_type = 'ad' AND sku IS NOT NULL AND sku <> '0'
), b AS (SELECT *, nullif(trim(regexp_replace(trim(regexp_replace(trim(regexp_replace(CASE WHEN trim(sku) = '' OR starts_with(trim(sku), 'amzn.gr.') THEN NULL ELSE trim(sku) END, '-(IDE|CA|IFR|NL)$', '')), '^(.*)__.*$', '\1', 's')), '^(.*)_.*$', '\1', 's')), '') AS base_sku FROM c
), uk AS (SELECT sku, sum(stock) AS stock FROM stock_levels WHERE location = 'UK' GROUP BY sku)
SELECT b.campaign_id, b.sku, b.base_sku, CAST(coalesce(uk.stock, 0) AS BIGINT) AS uk_stock,
       b.base_sku IN (SELECT sku FROM stock_levels) AS in_stock_table
FROM b LEFT JOIN uk ON uk.sku = b.base_sku
