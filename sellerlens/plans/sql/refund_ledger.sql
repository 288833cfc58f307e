-- What each Amazon refund cost, from settlement refund events.
WITH k AS (
  SELECT DISTINCT order_id, item_id FROM amazon_returns
), ev AS (
  SELECT c.* FROM amazon_charges c WHERE c.event = 'RefundEventList'
    AND EXISTS (SELECT 1 FROM k WHERE k.order_id = c.order_id AND k.item_id = c.item_id)
), g AS (
  SELECT order_id, item_id, currency,
         CAST(round(coalesce(sum(CAST(CASE WHEN starts_with(charge_type, 'Principal') THEN amount END AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS principal,
         CAST(round(coalesce(sum(CAST(CASE WHEN starts_with(charge_type, 'Tax') THEN amount END AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS tax,
         CAST(round(coalesce(sum(CAST(CASE WHEN charge_type = 'Commission' THEN amount END AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS commission,
         CAST(round(coalesce(sum(CAST(CASE WHEN charge_type = 'RefundCommission' THEN amount END AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS refund_fee,
         CAST(round(coalesce(sum(CAST(CASE WHEN starts_with(charge_type, 'DigitalServicesFee') THEN amount END AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS digital_fee,
         CAST(round(coalesce(sum(CAST(amount AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS net
  FROM ev GROUP BY order_id, item_id, currency
)
SELECT *, CAST(-(principal + tax) AS DECIMAL(18,2)) AS paid_to_buyer FROM g
