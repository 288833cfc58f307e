-- Conversation threads with message count and first and last time.
SELECT from_msg, order_id, asin, subject, count(DISTINCT message_id) AS messages, min(date) AS first_at, max(date) AS last_at,
       count(DISTINCT CASE WHEN is_resolved = 0 THEN message_id END) AS unresolved
FROM buyer_messages GROUP BY ALL
