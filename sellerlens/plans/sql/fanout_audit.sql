-- How much a naive order-id join of eBay returns to order lines inflates refunds.
WITH r AS (
  SELECT id, order_id, coalesce(seller_currency, 'UNSPECIFIED') AS ccy, coalesce(seller_refund_amount, 0) AS refund
  FROM ebay_returns WHERE res_his_order = 0
), n AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id
), g AS (
  SELECT ccy, count(*) AS returns, CAST(round(coalesce(sum(CAST(refund AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS true_total,
         CAST(round(sum(CAST(refund AS DECIMAL(38,10)) * greatest(coalesce(n, 0), 1)), 2) AS DECIMAL(18,2)) AS naive_total,
         count(*) FILTER (WHERE coalesce(n, 0) > 1) AS fanout_returns,
         count(DISTINCT CASE WHEN coalesce(n, 0) > 1 THEN r.order_id END) AS fanout_orders
  FROM r LEFT JOIN n USING (order_id) GROUP BY ccy
)
SELECT *, CAST(CASE WHEN (CAST(true_total * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(100 * (CAST((naive_total - true_total) * 100 AS HUGEINT))) * sign(CAST(true_total * 100 AS HUGEINT)) * ((2 * 100 * 100 * abs(CAST((naive_total - true_total) * 100 AS HUGEINT)) + abs(CAST(true_total * 100 AS HUGEINT))) // (2 * abs(CAST(true_total * 100 AS HUGEINT)))) / 100.0 END AS DOUBLE) AS inflation_pct FROM g
