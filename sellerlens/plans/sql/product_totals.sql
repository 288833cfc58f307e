-- Google Shopping product metrics per campaign, parent product, variation and item.
WITH camp AS (SELECT source, parent_id AS campaign_id, record_name AS name, record_subtype AS subtype, record_status AS status FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, parent_id ORDER BY snapshot_date DESC, ppc_etl_id DESC) AS rn FROM ad_entities WHERE record_main_type = 'campaign') WHERE rn = 1)), g AS (
  SELECT parent_id AS campaign_id, ref_id AS parent_product, sku AS variation, record_id AS item, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend) AS DECIMAL(18,2)) AS spend, CAST(sum(sales) AS DECIMAL(18,2)) AS sales, CAST(sum(orders) AS DECIMAL(18,2)) AS orders
  FROM ad_daily WHERE source = 3 AND record_type = 'product' AND date >= DATE '2026-04-01' AND date < DATE '2026-07-01' GROUP BY ALL
)
SELECT g.campaign_id, camp.name AS campaign_name, parent_product, variation, item, impressions, clicks, spend, sales, orders,
       CAST(CASE WHEN (CAST(round((spend) * 100) AS HUGEINT)) = 0 THEN NULL ELSE sign(1 * (CAST(round((sales) * 100) AS HUGEINT))) * sign(CAST(round((spend) * 100) AS HUGEINT)) * ((2 * 1 * 100 * abs(CAST(round((sales) * 100) AS HUGEINT)) + abs(CAST(round((spend) * 100) AS HUGEINT))) // (2 * abs(CAST(round((spend) * 100) AS HUGEINT)))) / 100.0 END AS DOUBLE) AS roas
FROM g LEFT JOIN camp ON camp.source = 3 AND camp.campaign_id = g.campaign_id
