-- Metrics per campaign at campaign grain per platform, with latest attributes.
WITH camp AS (SELECT source, parent_id AS campaign_id, record_name AS name, record_subtype AS subtype, record_status AS status FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, parent_id ORDER BY snapshot_date DESC, ppc_etl_id DESC) AS rn FROM ad_entities WHERE record_main_type = 'campaign') WHERE rn = 1)), f AS (SELECT *, CASE WHEN source = 1 THEN parent_id ELSE record_id END AS campaign_id FROM ad_daily
  WHERE ((source = 1 AND record_type = 'ad') OR (source IN (2, 3) AND record_type = 'campaign')) AND date >= DATE '2026-04-01' AND date < DATE '2026-07-01'), g AS (
  SELECT source, campaign_id, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend) AS DECIMAL(18,2)) AS spend, CAST(sum(sales) AS DECIMAL(18,2)) AS sales, CAST(sum(orders) AS DECIMAL(18,2)) AS orders FROM f GROUP BY source, campaign_id
)
SELECT g.source, g.campaign_id, camp.name, camp.subtype, camp.status, impressions, clicks, spend, sales, orders,
       CAST(CASE WHEN (CAST(round((sales) * 100) AS HUGEINT)) = 0 THEN NULL ELSE sign(100 * (CAST(round((spend) * 100) AS HUGEINT))) * sign(CAST(round((sales) * 100) AS HUGEINT)) * ((2 * 100 * 100 * abs(CAST(round((spend) * 100) AS HUGEINT)) + abs(CAST(round((sales) * 100) AS HUGEINT))) // (2 * abs(CAST(round((sales) * 100) AS HUGEINT)))) / 100.0 END AS DOUBLE) AS acos, CAST(CASE WHEN (CAST(round((spend) * 100) AS HUGEINT)) = 0 THEN NULL ELSE sign(1 * (CAST(round((sales) * 100) AS HUGEINT))) * sign(CAST(round((spend) * 100) AS HUGEINT)) * ((2 * 1 * 100 * abs(CAST(round((sales) * 100) AS HUGEINT)) + abs(CAST(round((spend) * 100) AS HUGEINT))) // (2 * abs(CAST(round((spend) * 100) AS HUGEINT)))) / 100.0 END AS DOUBLE) AS roas
FROM g LEFT JOIN camp USING (source, campaign_id)
