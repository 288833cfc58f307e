-- Amazon ad metrics per advertised SKU, without Sponsored Brands campaigns.
WITH sb AS (SELECT parent_id FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY snapshot_date DESC, ppc_etl_id DESC) AS rn FROM ad_entities WHERE record_main_type = 'campaign' AND source = 1) WHERE rn = 1) WHERE record_subtype = 'SB'), g AS (
  SELECT sku, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend) AS DECIMAL(18,2)) AS spend, CAST(sum(sales) AS DECIMAL(18,2)) AS sales, CAST(sum(orders) AS DECIMAL(18,2)) AS orders FROM ad_daily WHERE source = 1 AND record_type = 'ad' AND date >= DATE '2026-04-01' AND date < DATE '2026-07-01'
    AND parent_id NOT IN (SELECT parent_id FROM sb) GROUP BY sku
)
SELECT *, CAST(CASE WHEN (CAST(round((sales) * 100) AS HUGEINT)) = 0 THEN NULL ELSE sign(100 * (CAST(round((spend) * 100) AS HUGEINT))) * sign(CAST(round((sales) * 100) AS HUGEINT)) * ((2 * 100 * 100 * abs(CAST(round((spend) * 100) AS HUGEINT)) + abs(CAST(round((sales) * 100) AS HUGEINT))) // (2 * abs(CAST(round((sales) * 100) AS HUGEINT)))) / 100.0 END AS DOUBLE) AS acos, CAST(CASE WHEN (CAST(round((spend) * 100) AS HUGEINT)) = 0 THEN NULL ELSE sign(1 * (CAST(round((sales) * 100) AS HUGEINT))) * sign(CAST(round((spend) * 100) AS HUGEINT)) * ((2 * 1 * 100 * abs(CAST(round((sales) * 100) AS HUGEINT)) + abs(CAST(round((spend) * 100) AS HUGEINT))) // (2 * abs(CAST(round((spend) * 100) AS HUGEINT)))) / 100.0 END AS DOUBLE) AS roas, CAST(CASE WHEN (impressions) = 0 THEN NULL ELSE sign(100 * (clicks)) * sign(impressions) * ((2 * 100 * 100 * abs(clicks) + abs(impressions)) // (2 * abs(impressions))) / 100.0 END AS DOUBLE) AS ctr, CAST(CASE WHEN (clicks * 100) = 0 THEN NULL ELSE sign(1 * (CAST(round(spend * 100) AS HUGEINT))) * sign(clicks * 100) * ((2 * 1 * 100 * abs(CAST(round(spend * 100) AS HUGEINT)) + abs(clicks * 100)) // (2 * abs(clicks * 100))) / 100.0 END AS DOUBLE) AS cpc FROM g
