-- First candidate base SKU that exists in stock, with its verification status.
WITH s AS (
  SELECT DISTINCT sku FROM listings WHERE wrong_sku = 0 AND sku IS NOT NULL
), c AS (
  SELECT sku, CASE WHEN trim(sku) = '' OR starts_with(trim(sku), 'amzn.gr.') THEN NULL ELSE trim(sku) END AS c0 FROM s
), c2 AS (
  SELECT sku, c0, nullif(regexp_replace(regexp_replace(c0, '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]+$', ''), '') AS c1, nullif(regexp_replace(regexp_replace(regexp_replace(c0, '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]+$', ''), '') AS c2 FROM c
), cand AS (
  SELECT sku, 0 AS pos, c0 AS candidate FROM c2
  UNION ALL SELECT sku, 1, c1 FROM c2
  UNION ALL SELECT sku, 2, c2 FROM c2
  UNION ALL SELECT sku, 3, nullif(trim(regexp_replace(trim(regexp_replace(trim(regexp_replace(c0, '-(IDE|CA|IFR|NL)$', '')), '^(.*)__.*$', '\1', 's')), '^(.*)_.*$', '\1', 's')), '') FROM c2
  UNION ALL SELECT sku, 4, nullif(trim(regexp_replace(trim(regexp_replace(trim(regexp_replace(c2, '-(IDE|CA|IFR|NL)$', '')), '^(.*)__.*$', '\1', 's')), '^(.*)_.*$', '\1', 's')), '') FROM c2
), hit AS (
  SELECT * FROM cand WHERE candidate IN (SELECT sku FROM stock_levels)
), g AS (
  SELECT sku, arg_min(candidate, pos) AS base_sku, count(DISTINCT candidate) AS n FROM hit GROUP BY sku
)
SELECT s.sku, g.base_sku,
       CASE WHEN coalesce(g.n, 0) = 1 THEN 'verified' WHEN coalesce(g.n, 0) > 1 THEN 'ambiguous' ELSE 'unresolved' END AS status,
       CAST(coalesce(g.n, 0) AS INTEGER) AS candidates_stocked
FROM s LEFT JOIN g ON g.sku = s.sku
