-- Current eBay returns split evenly over the distinct SKUs of their order line.
WITH r AS (
  SELECT 'ebay' AS platform, 2 AS channel, id AS return_id, CAST(request_date AS DATE) AS request_date, order_id,
         CAST(item_id AS VARCHAR) AS item_id, CAST(NULL AS VARCHAR) AS sku, CAST(NULL AS VARCHAR) AS asin,
         reason AS reason_raw, reason, coalesce(seller_currency, 'UNSPECIFIED') AS ccy,
         seller_currency AS currency_raw, seller_refund_amount AS refund, return_qty AS qty,
         CAST(NULL AS DOUBLE) AS label_cost, market_place_code AS marketplace, sub_source AS store, status, comments
  FROM ebay_returns WHERE res_his_order = 0 AND request_date >= TIMESTAMP '2026-04-01 00:00:00'
), c AS (
  SELECT DISTINCT l.order_id, l.item_id, l.sku FROM order_lines l
  WHERE EXISTS (SELECT 1 FROM r WHERE r.order_id = l.order_id AND r.item_id = l.item_id)
), n AS (
  SELECT order_id, item_id, count(*) AS n_skus FROM c GROUP BY order_id, item_id
), alloc AS (
  SELECT r.return_id, r.ccy, r.reason, r.marketplace, r.request_date,
         CASE WHEN n.n_skus IS NULL OR c.sku IS NULL THEN '(UNATTRIBUTED — no matching order line)' ELSE c.sku END AS sku,
         CAST(coalesce(n.n_skus, 0) AS BIGINT) AS n_skus,
         coalesce(r.refund, 0) / greatest(coalesce(n.n_skus, 0), 1) AS alloc_refund,
         coalesce(r.qty, 0) / greatest(coalesce(n.n_skus, 0), 1) AS alloc_units
  FROM r LEFT JOIN c ON c.order_id = r.order_id AND c.item_id = r.item_id
         LEFT JOIN n ON n.order_id = r.order_id AND n.item_id = r.item_id
)
SELECT * FROM alloc
