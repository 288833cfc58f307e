-- Whether and when each Amazon refund reached the settlement ledger.
WITH r AS (
  SELECT * FROM amazon_returns WHERE request_date >= DATE '2026-04-01'
), p AS (
  SELECT order_id, item_id, min(date) AS first_posted,
         sum(CAST(CASE WHEN starts_with(charge_type, 'Principal') OR starts_with(charge_type, 'Tax') THEN amount END AS DECIMAL(38,10))) AS pt
  FROM amazon_charges WHERE event = 'RefundEventList' GROUP BY order_id, item_id
)
SELECT r.id AS return_id, r.refunded_amount, p.order_id IS NOT NULL AS posted, p.first_posted,
       CASE WHEN p.order_id IS NOT NULL THEN CAST(round(-coalesce(p.pt, 0), 2) AS DECIMAL(18,2)) END AS ledger_refund,
       coalesce(CAST(round(CAST(r.refunded_amount AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)),
                CASE WHEN p.order_id IS NOT NULL THEN CAST(round(-coalesce(p.pt, 0), 2) AS DECIMAL(18,2)) END) AS refund_filled
FROM r LEFT JOIN p ON p.order_id = r.order_id AND p.item_id = r.item_id
