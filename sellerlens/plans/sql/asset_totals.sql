-- Google asset metrics per asset group and asset.
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parent_id, child_id ORDER BY snapshot_date DESC, ppc_etl_id DESC) AS rn FROM ad_entities WHERE record_main_type = 'asset' AND source = 3) WHERE rn = 1), g AS (
  SELECT parent_id AS asset_group_id, record_id AS asset_id, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend) AS DECIMAL(18,2)) AS spend, CAST(sum(sales) AS DECIMAL(18,2)) AS sales, CAST(sum(orders) AS DECIMAL(18,2)) AS orders FROM ad_daily
  WHERE source = 3 AND record_type = 'asset' AND date >= DATE '2026-04-01' AND date < DATE '2026-07-01' GROUP BY ALL
)
SELECT g.asset_group_id, g.asset_id, k.record_subtype AS asset_kind, impressions, clicks, spend, sales, orders, CAST(CASE WHEN (impressions) = 0 THEN NULL ELSE sign(100 * (clicks)) * sign(impressions) * ((2 * 100 * 100 * abs(clicks) + abs(impressions)) // (2 * abs(impressions))) / 100.0 END AS DOUBLE) AS ctr
FROM g LEFT JOIN k ON k.parent_id = g.asset_group_id AND k.child_id = g.asset_id
