-- Ad rows rolled up to their ad group with latest name and bid.
WITH grp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, parent_id, child_id ORDER BY snapshot_date DESC, ppc_etl_id DESC) AS rn FROM ad_entities WHERE record_main_type = 'ad_group') WHERE rn = 1), g AS (
  SELECT source, parent_id AS campaign_id, child_id AS ad_group_id, count(DISTINCT record_id) AS ads, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend) AS DECIMAL(18,2)) AS spend, CAST(sum(sales) AS DECIMAL(18,2)) AS sales, CAST(sum(orders) AS DECIMAL(18,2)) AS orders
  FROM ad_daily WHERE record_type = 'ad' AND source IN (1, 2) AND date >= DATE '2026-04-01' AND date < DATE '2026-07-01' GROUP BY ALL
)
SELECT g.source, g.campaign_id, g.ad_group_id, grp.record_name AS group_name, grp.bid, ads, impressions, clicks, spend, sales, orders
FROM g LEFT JOIN grp ON grp.source = g.source AND grp.parent_id = g.campaign_id AND grp.child_id = g.ad_group_id
