-- Valid Amazon and eBay listings with their base SKUs and regional stock.
WITH l AS (
  SELECT *, CASE WHEN trim(mapped_sku) IS NULL OR trim(mapped_sku) = '' THEN sku ELSE trim(mapped_sku) END AS lsku,
         CASE WHEN market_place IN ('Amazon.com', 'EBAY_US') THEN 'US' WHEN market_place IN ('Amazon.co.uk', 'EBAY_GB') THEN 'UK' ELSE 'DE' END AS region
  FROM listings WHERE which_channel IN (1, 2) AND wrong_sku = 0 AND is_parent = 0
), s AS (SELECT DISTINCT lsku AS sku FROM l WHERE lsku IS NOT NULL), c AS (
  SELECT sku, CASE WHEN trim(sku) = '' OR starts_with(trim(sku), 'amzn.gr.') THEN NULL ELSE trim(sku) END AS c0 FROM s
), c2 AS (
  SELECT sku, c0, nullif(regexp_replace(regexp_replace(c0, '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]+$', ''), '') AS c1, nullif(regexp_replace(regexp_replace(regexp_replace(c0, '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]*(_ *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *|- *(AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}) *| (AM[A-Z0-9]{0,4}|FB[A-Z]|ADE|AFR|[A-Z]{1,2}))$', ''), '[_ ]+$', ''), '') AS c2 FROM c
), cand AS (
  SELECT sku, 0 AS pos, c0 AS candidate FROM c2 UNION ALL SELECT sku, 1, c1 FROM c2 UNION ALL SELECT sku, 2, c2 FROM c2
  UNION ALL SELECT sku, 3, nullif(trim(regexp_replace(trim(regexp_replace(trim(regexp_replace(c0, '-(IDE|CA|IFR|NL)$', '')), '^(.*)__.*$', '\1', 's')), '^(.*)_.*$', '\1', 's')), '') FROM c2 UNION ALL SELECT sku, 4, nullif(trim(regexp_replace(trim(regexp_replace(trim(regexp_replace(c2, '-(IDE|CA|IFR|NL)$', '')), '^(.*)__.*$', '\1', 's')), '^(.*)_.*$', '\1', 's')), '') FROM c2
), hit AS (
  SELECT * FROM cand WHERE candidate IN (SELECT sku FROM stock_levels)
), g AS (
  SELECT sku, arg_min(candidate, pos) AS base_sku, count(DISTINCT candidate) AS n FROM hit GROUP BY sku
), ver AS (
  SELECT s.sku, g.base_sku, CASE WHEN coalesce(g.n, 0) = 1 THEN 'verified' WHEN coalesce(g.n, 0) > 1 THEN 'ambiguous' ELSE 'unresolved' END AS status
  FROM s LEFT JOIN g ON g.sku = s.sku
), t AS (
  SELECT l.*, ver.base_sku, ver.status AS sku_status,
         row_number() OVER (PARTITION BY l.ref_id, l.which_channel, l.market_place, l.sub_source, ver.base_sku ORDER BY l.id) AS rn
  FROM l LEFT JOIN ver ON ver.sku = l.lsku
), st AS (SELECT sku, location, sum(stock) AS stock FROM stock_levels GROUP BY ALL)
SELECT t.ref_id, t.which_channel, t.market_place, t.sub_source, t.base_sku, coalesce(t.sku_status, 'unresolved') AS sku_status,
       t.region, CAST(coalesce(st.stock, 0) AS BIGINT) AS stock
FROM t LEFT JOIN st ON st.sku = t.base_sku AND st.location = t.region WHERE t.rn = 1
