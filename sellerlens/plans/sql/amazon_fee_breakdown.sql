-- Signed Amazon settlement amounts per ASIN, event and charge type.
WITH c AS (
  SELECT *, regexp_replace(charge_type, '_[0-9]+$', '') AS charge FROM amazon_charges
  WHERE date >= DATE '2026-04-01' AND date < DATE '2026-07-01'
), a AS (
  SELECT order_id, item_id, min(asin) AS asin FROM order_lines WHERE source = 1 GROUP BY order_id, item_id
)
SELECT a.asin, c.event, c.charge, c.currency, CAST(round(coalesce(sum(CAST(c.amount AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS amount, count(*) AS charges
FROM c LEFT JOIN a ON a.order_id = c.order_id AND a.item_id = CAST(c.item_id AS VARCHAR)
GROUP BY ALL
