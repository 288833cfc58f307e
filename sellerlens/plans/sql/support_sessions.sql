WITH messages AS (
    SELECT 1 AS source, id, message_id, lower(trim(from_msg, ' ')) AS customer, date AS at_time FROM buyer_messages
    UNION ALL
    SELECT 2, id, message_id, lower(trim(sender_id, ' ')), receive_date FROM support_records
    WHERE kind = 'ebay_messages' AND folder_id = 0 AND ext_message_id IS NOT NULL
    UNION ALL
    SELECT 3, id, message_id, lower(trim(from_msg, ' ')), receive_date FROM support_records WHERE kind = 'shopify_messages'
),
once AS (
    SELECT * FROM messages
    QUALIFY message_id IS NULL OR row_number() OVER (PARTITION BY source, message_id ORDER BY id) = 1
),
customers AS (
    SELECT * FROM once
    WHERE at_time IS NOT NULL AND customer <> ''
      AND customer NOT IN ('ebay', 'no-reply@notify.example.invalid', 'seller-alerts@notify.example.invalid', 'no-reply@mailer.example.invalid',
                           'mailer@platform.example.invalid', 'stock@northquay.example.invalid')
      AND NOT (source = 3 AND customer IN (SELECT lower(trim(to_msg, ' ')) FROM support_records WHERE kind = 'shopify_messages' AND to_msg IS NOT NULL))
),
starts AS (
    SELECT *, CASE WHEN at_time < lag(at_time) OVER (PARTITION BY source, customer ORDER BY at_time) + INTERVAL 72 HOUR THEN 0 ELSE 1 END AS starts
    FROM customers
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY source, customer ORDER BY at_time, id ROWS UNBOUNDED PRECEDING) AS session FROM starts
)
SELECT source, customer, min(at_time) AS first_at, max(at_time) AS last_at, count(*) AS messages
FROM numbered
GROUP BY source, customer, session
