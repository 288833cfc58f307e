-- Amazon completed sales split into FBA and merchant-fulfilled per marketplace.
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE order_status = 'Completed' AND order_date >= TIMESTAMP '2026-04-01 00:00:00' AND order_date < TIMESTAMP '2026-07-01 00:00:00' AND source = 1), g AS (
  SELECT market_place, CASE WHEN coalesce(fba_sales, false) THEN 'FBA' ELSE 'FBM' END AS fulfilment,
         round(sum(CAST(order_total AS DECIMAL(38,10))), 2) AS rev, CAST(sum(quantity) AS BIGINT) AS units,
         count(DISTINCT order_item_info) AS lines
  FROM l GROUP BY ALL
)
SELECT market_place, fulfilment, CAST(rev AS DOUBLE) AS revenue, units, lines,
       CAST(CASE WHEN (sum(CAST(rev * 100 AS HUGEINT)) OVER (PARTITION BY market_place)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (CAST(rev * 100 AS HUGEINT)) + (sum(CAST(rev * 100 AS HUGEINT)) OVER (PARTITION BY market_place))) // (2 * (sum(CAST(rev * 100 AS HUGEINT)) OVER (PARTITION BY market_place)))) / 10.0 END AS DOUBLE) AS share_pct
FROM g
