-- Amazon keyword metrics per keyword, match type and campaign.
WITH camp AS (SELECT source, parent_id AS campaign_id, record_name AS name, record_subtype AS subtype, record_status AS status FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, parent_id ORDER BY snapshot_date DESC, ppc_etl_id DESC) AS rn FROM ad_entities WHERE record_main_type = 'campaign') WHERE rn = 1)), g AS (
  SELECT campaign_id, keyword_id, keyword_text, match_type, count(DISTINCT term) AS terms, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend) AS DECIMAL(18,2)) AS spend, CAST(sum(sales) AS DECIMAL(18,2)) AS sales, CAST(sum(orders) AS BIGINT) AS orders
  FROM search_term_daily WHERE type = 'keyword' AND date >= DATE '2026-04-01' AND date < DATE '2026-07-01' GROUP BY ALL
)
SELECT g.campaign_id, camp.name AS campaign_name, keyword_id, keyword_text, match_type, terms, impressions, clicks, spend, sales,
       orders, CAST(CASE WHEN (CAST(round((sales) * 100) AS HUGEINT)) = 0 THEN NULL ELSE sign(100 * (CAST(round((spend) * 100) AS HUGEINT))) * sign(CAST(round((sales) * 100) AS HUGEINT)) * ((2 * 100 * 100 * abs(CAST(round((spend) * 100) AS HUGEINT)) + abs(CAST(round((sales) * 100) AS HUGEINT))) // (2 * abs(CAST(round((sales) * 100) AS HUGEINT)))) / 100.0 END AS DOUBLE) AS acos, CAST(CASE WHEN (impressions) = 0 THEN NULL ELSE sign(100 * (clicks)) * sign(impressions) * ((2 * 100 * 100 * abs(clicks) + abs(impressions)) // (2 * abs(impressions))) / 100.0 END AS DOUBLE) AS ctr
FROM g LEFT JOIN camp ON camp.source = 1 AND camp.campaign_id = g.campaign_id
