-- Organic funnel per channel and category over [2026-04-01, 2026-07-01).
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ref_id, which_channel, sub_source, date ORDER BY id) AS rn FROM traffic_daily WHERE date >= DATE '2026-04-01' AND date < DATE '2026-07-01') WHERE rn = 1), g AS (
  SELECT which_channel, category_name, count(DISTINCT ref_id) AS listings, CAST(sum(impression) AS BIGINT) AS impressions,
         CAST(sum(click) AS BIGINT) AS clicks, CAST(coalesce(sum(conversion), 0) AS DECIMAL(18,2)) AS conversions
  FROM t GROUP BY ALL
)
SELECT *, CAST(CASE WHEN (impressions) = 0 THEN NULL ELSE sign(1 * (clicks)) * sign(impressions) * ((2 * 1 * 10000 * abs(clicks) + abs(impressions)) // (2 * abs(impressions))) / 10000.0 END AS DOUBLE) AS ctr, CAST(CASE WHEN (clicks * 100) = 0 THEN NULL ELSE sign(1 * (CAST(conversions * 100 AS HUGEINT))) * sign(clicks * 100) * ((2 * 1 * 10000 * abs(CAST(conversions * 100 AS HUGEINT)) + abs(clicks * 100)) // (2 * abs(clicks * 100))) / 10000.0 END AS DOUBLE) AS cvr FROM g
