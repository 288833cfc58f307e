-- Share of return keys found in order lines.
WITH a AS (
  SELECT 'amazon_sku' AS "check", count(*) AS left_keys, count(*) FILTER (WHERE sku IN (SELECT sku FROM order_lines WHERE source = 1)) AS found
  FROM (SELECT DISTINCT sku FROM amazon_returns WHERE sku IS NOT NULL)
), e AS (
  SELECT 'ebay_line', count(*), count(*) FILTER (WHERE EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = k.order_id AND l.item_id = k.item_id))
  FROM (SELECT DISTINCT order_id, CAST(item_id AS VARCHAR) AS item_id FROM ebay_returns WHERE res_his_order = 0) k
), u AS (SELECT * FROM a UNION ALL SELECT * FROM e)
SELECT "check", left_keys, found, CAST(CASE WHEN (left_keys) = 0 THEN NULL ELSE sign(1 * (found)) * sign(left_keys) * ((2 * 1 * 10000 * abs(found) + abs(left_keys)) // (2 * abs(left_keys))) / 10000.0 END AS DOUBLE) AS share, coalesce(CAST(CASE WHEN (left_keys) = 0 THEN NULL ELSE sign(1 * (found)) * sign(left_keys) * ((2 * 1 * 10000 * abs(found) + abs(left_keys)) // (2 * abs(left_keys))) / 10000.0 END AS DOUBLE) >= 0.9, false) AS passes FROM u
