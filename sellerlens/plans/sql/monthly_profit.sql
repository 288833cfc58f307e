WITH lines AS (
  SELECT DISTINCT ON (order_item_info) * FROM order_lines WHERE order_status = 'Completed' AND source IN (1, 2, 3)
), heads AS (
  SELECT DISTINCT ON (source, order_id) source, order_id, date_trunc('month', order_date)::DATE AS month, order_sub_source AS store, market_place
  FROM lines WHERE order_id IS NOT NULL ORDER BY source, order_id, order_date NULLS LAST, order_item_info
), sold AS (
  SELECT source, order_id, coalesce(sum(order_total::DECIMAL(28, 10)), 0) AS revenue FROM lines WHERE order_id IS NOT NULL GROUP BY ALL
), ship AS (
  SELECT DISTINCT ON (order_id) order_id, carrier_charge, carrier_charge_currency FROM order_records WHERE kind = 'shipments' ORDER BY order_id, id
), costs AS (
  SELECT 1 AS source, order_id, -amount::DECIMAL(28, 10) AS cost, currency AS ccy FROM amazon_charges
  WHERE event = 'RefundEventList' OR event = 'ShipmentEventList'
        AND regexp_replace(charge_type, '_[0-9]+$', '') NOT IN ('Principal', 'ShippingCharge', 'Tax', 'ShippingTax')
  UNION ALL
  SELECT 2, order_id, fee::DECIMAL(28, 10) * CASE WHEN transaction_type = 'REFUND' OR transaction_type <> 'SALE' AND booking_entry = 'CREDIT' THEN -1 ELSE 1 END, fee_currency
  FROM ebay_fees WHERE transaction_type IN ('SALE', 'REFUND')
     OR transaction_type = 'NON_SALE_CHARGE' AND fee_type IN ('AD_FEE', 'PREMIUM_AD_FEES') AND booking_entry IN ('DEBIT', 'CREDIT')
  UNION ALL
  SELECT 3, order_id, CASE type WHEN 'charge' THEN fee WHEN 'refund_failure' THEN -abs(amount) ELSE abs(amount) END::DECIMAL(28, 10), currency
  FROM order_records WHERE kind = 'shopify_payments' AND test = 0
    AND (type = 'charge' AND source_type = 'charge' AND payout_status IN ('paid', 'in_transit')
      OR type = 'refund' AND source_type = 'Payments::Refund' AND payout_status IN ('paid', 'in_transit')
      OR type = 'adjustment' AND amount < 0 AND payout_status IN ('paid', 'pending')
      OR type = 'refund_failure' AND source_type = 'Payments::Refund' AND payout_status = 'paid')
), booked AS (
  SELECT source, order_id, cost, 0 AS carrier, ccy FROM costs WHERE cost IS NOT NULL
  UNION ALL SELECT source, order_id, 0, carrier_charge::DECIMAL(28, 10), carrier_charge_currency FROM ship JOIN heads USING (order_id) WHERE carrier_charge IS NOT NULL
), per_order AS (
  SELECT source, order_id, sum(cost) AS platform, sum(carrier) AS carrier, count(DISTINCT ccy) > 1 AS mixed FROM booked GROUP BY ALL
), joined AS (
  SELECT month, source, store, market_place, revenue, coalesce(platform, 0) AS platform, coalesce(carrier, 0) AS carrier, coalesce(mixed, false) AS mixed
  FROM heads JOIN sold USING (source, order_id) LEFT JOIN per_order USING (source, order_id)
)
SELECT month, source, store, market_place, count(*) FILTER (NOT mixed) AS orders, count(*) FILTER (mixed) AS mixed_orders,
       round(coalesce(sum(revenue) FILTER (NOT mixed), 0), 2) AS revenue, round(coalesce(sum(platform) FILTER (NOT mixed), 0), 2) AS platform_cost,
       round(coalesce(sum(carrier) FILTER (NOT mixed), 0), 2) AS carrier_cost,
       round(coalesce(sum(revenue - platform - carrier) FILTER (NOT mixed), 0), 2) AS net_profit
FROM joined GROUP BY month, source, store, market_place
