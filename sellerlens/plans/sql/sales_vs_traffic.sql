-- Completed revenue and orders per listing beside its organic funnel.
WITH s AS (
  SELECT CAST(source AS INTEGER) AS channel, CASE source WHEN 1 THEN asin WHEN 2 THEN item_id WHEN 3 THEN product_id END AS ref_id, sum(CAST(order_total AS DECIMAL(38,10))) AS rev,
         count(DISTINCT order_id) AS orders
  FROM (SELECT DISTINCT * FROM order_lines WHERE order_status = 'Completed' AND order_date >= TIMESTAMP '2026-04-01 00:00:00' AND order_date < TIMESTAMP '2026-07-01 00:00:00' AND source IN (1, 2, 3))
  WHERE CASE source WHEN 1 THEN asin WHEN 2 THEN item_id WHEN 3 THEN product_id END IS NOT NULL GROUP BY 1, 2
), t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ref_id, which_channel, sub_source, date ORDER BY id) AS rn FROM traffic_daily WHERE date >= DATE '2026-04-01' AND date < DATE '2026-07-01') WHERE rn = 1), o AS (
  SELECT which_channel AS channel, ref_id, sum(impression) AS impressions, sum(click) AS clicks, sum(conversion) AS conversions
  FROM t GROUP BY 1, 2
), j AS (
  SELECT coalesce(s.channel, o.channel) AS channel, coalesce(s.ref_id, o.ref_id) AS ref_id,
         CAST(round(coalesce(rev, 0), 2) AS DOUBLE) AS revenue, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
         CAST(coalesce(impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(clicks, 0) AS BIGINT) AS clicks,
         CAST(coalesce(conversions, 0) AS DECIMAL(18,2)) AS conversions
  FROM s FULL JOIN o ON o.channel = s.channel AND o.ref_id = s.ref_id
)
SELECT *, CAST(CASE WHEN (clicks) = 0 THEN NULL ELSE sign(100 * (orders)) * sign(clicks) * ((2 * 100 * 100 * abs(orders) + abs(clicks)) // (2 * abs(clicks))) / 100.0 END AS DOUBLE) AS cvr FROM j
