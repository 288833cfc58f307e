-- Connected groups of SKU spellings linked by mappings and shared listing keys (full closure).
WITH RECURSIVE v AS (
  SELECT ref_id, which_channel, market_place, sub_source,
         nullif(trim(sku), '') AS s, nullif(trim(mapped_sku), '') AS m
  FROM listings WHERE wrong_sku = 0
), nodes AS (
  SELECT s AS node FROM v WHERE s IS NOT NULL UNION SELECT m FROM v WHERE m IS NOT NULL
), e AS (
  SELECT s AS a, m AS b FROM v WHERE s IS NOT NULL AND m IS NOT NULL
  UNION SELECT v1.s, v2.s FROM v v1 JOIN v v2 USING (ref_id, which_channel, market_place, sub_source)
  WHERE v1.s IS NOT NULL AND v2.s IS NOT NULL
), ue AS (
  SELECT a, b FROM e UNION SELECT b, a FROM e UNION SELECT node, node FROM nodes
), reach(node, other) AS (
  SELECT a, b FROM ue
  UNION
  SELECT r.node, ue.b FROM reach r JOIN ue ON ue.a = r.other
), g AS (
  SELECT node, min(other) AS group_id FROM reach GROUP BY node
)
SELECT node AS sku, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
