-- eBay fees per item, transaction type and fee type, debits and credits apart.
WITH g AS (
  SELECT item_id, transaction_type, fee_type, fee_currency,
         CAST(round(coalesce(sum(CAST(CASE WHEN booking_entry = 'DEBIT' THEN fee END AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS debit,
         CAST(round(coalesce(sum(CAST(CASE WHEN booking_entry = 'CREDIT' THEN fee END AS DECIMAL(38,10))), 0), 2) AS DECIMAL(18,2)) AS credit, count(*) AS rows
  FROM ebay_fees WHERE transaction_date >= DATE '2026-04-01' AND transaction_date < DATE '2026-07-01'
  GROUP BY ALL
)
SELECT item_id, transaction_type, fee_type, fee_currency, debit, credit, CAST(debit - credit AS DECIMAL(18,2)) AS net, rows FROM g
