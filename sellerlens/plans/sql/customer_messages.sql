-- Daily buyer message counts per store without system senders.
SELECT CAST(date AS DATE) AS day, sub_source, count(DISTINCT message_id) AS messages,
       count(DISTINCT CASE WHEN order_id IS NOT NULL THEN message_id END) AS with_order,
       count(DISTINCT CASE WHEN is_resolved = 0 THEN message_id END) AS unresolved
FROM buyer_messages
WHERE from_msg IS NULL OR lower(trim(from_msg)) NOT IN ('no-reply@notify.example.invalid', 'seller-alerts@notify.example.invalid')
GROUP BY ALL
