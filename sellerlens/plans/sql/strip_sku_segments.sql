-- Inventory SKU of every SKU seen in listings and orders, by the segment rule.
WITH s AS (SELECT DISTINCT sku FROM (SELECT sku FROM listings UNION ALL SELECT sku FROM order_lines) WHERE sku IS NOT NULL), c AS (SELECT sku, CASE WHEN trim(sku) = '' OR starts_with(trim(sku), 'amzn.gr.') THEN NULL ELSE trim(sku) END AS x FROM s)
SELECT sku, nullif(trim(regexp_replace(trim(regexp_replace(trim(regexp_replace(x, '-(IDE|CA|IFR|NL)$', '')), '^(.*)__.*$', '\1', 's')), '^(.*)_.*$', '\1', 's')), '') AS base_sku FROM c
