-- June 2026 completed revenue against May 2026 per channel and marketplace.
WITH l AS (
  SELECT DISTINCT * FROM order_lines WHERE order_status = 'Completed'
    AND order_date >= TIMESTAMP '2026-05-01 00:00:00' AND order_date < TIMESTAMP '2026-07-01 00:00:00'
), g AS (
  SELECT source, market_place,
         round(coalesce(sum(CASE WHEN order_date >= TIMESTAMP '2026-06-01 00:00:00' THEN CAST(order_total AS DECIMAL(38,10)) END), 0), 2) AS cur,
         round(coalesce(sum(CASE WHEN order_date < TIMESTAMP '2026-06-01 00:00:00' THEN CAST(order_total AS DECIMAL(38,10)) END), 0), 2) AS pri,
         CAST(coalesce(sum(CASE WHEN order_date >= TIMESTAMP '2026-06-01 00:00:00' THEN quantity END), 0) AS BIGINT) AS units_current,
         CAST(coalesce(sum(CASE WHEN order_date < TIMESTAMP '2026-06-01 00:00:00' THEN quantity END), 0) AS BIGINT) AS units_prior
  FROM l GROUP BY ALL
)
SELECT source, market_place, CAST(cur AS DOUBLE) AS revenue_current, CAST(pri AS DOUBLE) AS revenue_prior,
       units_current, units_prior, CAST(cur - pri AS DOUBLE) AS change,
       CAST(CASE WHEN (CAST(pri * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(100 * (CAST((cur - pri) * 100 AS HUGEINT))) * sign(CAST(pri * 100 AS HUGEINT)) * ((2 * 100 * 10 * abs(CAST((cur - pri) * 100 AS HUGEINT)) + abs(CAST(pri * 100 AS HUGEINT))) // (2 * abs(CAST(pri * 100 AS HUGEINT)))) / 10.0 END AS DOUBLE) AS change_pct
FROM g
