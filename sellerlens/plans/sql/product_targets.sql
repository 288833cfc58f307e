-- Metrics per targeted ASIN and match type.
WITH g AS (
  SELECT upper(trim(term)) AS target, match_type, count(DISTINCT keyword_text) AS expressions, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend) AS DECIMAL(18,2)) AS spend, CAST(sum(sales) AS DECIMAL(18,2)) AS sales, CAST(sum(orders) AS BIGINT) AS orders
  FROM search_term_daily WHERE type = 'product_target' AND date >= DATE '2026-04-01' AND date < DATE '2026-07-01' GROUP BY ALL
)
SELECT *, CAST(CASE WHEN (CAST(round((sales) * 100) AS HUGEINT)) = 0 THEN NULL ELSE sign(100 * (CAST(round((spend) * 100) AS HUGEINT))) * sign(CAST(round((sales) * 100) AS HUGEINT)) * ((2 * 100 * 100 * abs(CAST(round((spend) * 100) AS HUGEINT)) + abs(CAST(round((sales) * 100) AS HUGEINT))) // (2 * abs(CAST(round((sales) * 100) AS HUGEINT)))) / 100.0 END AS DOUBLE) AS acos FROM g
