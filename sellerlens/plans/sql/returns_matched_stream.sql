WITH r AS (
    SELECT 1 AS channel, id AS return_id, order_id, item_id::VARCHAR AS item_id, request_date::DATE AS request_date FROM amazon_returns
    UNION ALL
    SELECT 2, id, order_id, item_id::VARCHAR, request_date::DATE FROM ebay_returns WHERE res_his_order = 0
)
SELECT r.channel, r.return_id, r.order_id, r.request_date, count(DISTINCT l.order_item_info) AS lines, min(l.order_date::DATE) AS ordered_on,
       (r.request_date - min(l.order_date::DATE))::INTEGER AS days_to_return
FROM r LEFT JOIN order_lines l ON l.source = r.channel AND l.order_id = r.order_id AND l.item_id = r.item_id
    AND r.request_date - l.order_date::DATE BETWEEN 0 AND 60
GROUP BY r.channel, r.return_id, r.order_id, r.request_date
