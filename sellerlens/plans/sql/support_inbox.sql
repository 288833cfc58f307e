WITH raw AS (
  SELECT 1 AS source, message_id, id AS row_id, sub_source AS store, from_msg AS sender, date AS received_at, subject, message_content AS body,
         coalesce(no_reply = 0 AND is_resolved = 0, false) AS awaiting_reply, message_id AS tag_key, root_cause
  FROM buyer_messages
  UNION ALL
  SELECT CASE kind WHEN 'ebay_messages' THEN 2 ELSE 3 END, message_id, id, sub_source, CASE kind WHEN 'ebay_messages' THEN sender_id ELSE from_msg END, receive_date,
         CASE WHEN subject LIKE '"%' AND json_valid(subject) THEN json_extract_string(subject, '$') ELSE subject END,
         CASE WHEN message_content LIKE '"%' AND json_valid(message_content) THEN json_extract_string(message_content, '$') ELSE message_content END,
         coalesce(CASE kind WHEN 'ebay_messages' THEN no_reply = 0 AND reply_status = 0 AND folder_id = 0 AND ext_message_id IS NOT NULL AND sender_id <> 'eBay'
                            ELSE no_reply = 0 AND is_resolved = 0 END, false),
         CASE kind WHEN 'ebay_messages' THEN ext_message_id::VARCHAR ELSE message_id END, root_cause
  FROM support_records WHERE kind IN ('ebay_messages', 'shopify_messages')
), once AS (
  SELECT DISTINCT ON (source, message_id) * FROM raw WHERE message_id IS NOT NULL ORDER BY source, message_id, row_id
), tags AS (
  SELECT DISTINCT ON (channel, message_id) CASE channel WHEN 'amazon' THEN 1 WHEN 'ebay' THEN 2 ELSE 3 END AS source, message_id AS tag_key, tag_name AS tag
  FROM support_records WHERE kind = 'tags' AND channel IN ('amazon', 'ebay', 'shopify') ORDER BY channel, message_id, id
), logs AS (
  SELECT DISTINCT source, try_cast(json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.message_row_id') AS BIGINT) AS row_id
  FROM support_records WHERE kind = 'app_logs' AND action = 'root_cause_confirmed'
)
SELECT source, message_id, row_id, store, sender, received_at, subject, body, awaiting_reply, tag,
       CASE WHEN (source, row_id) IN (SELECT (l.source, l.row_id) FROM logs l WHERE l.source IS NOT NULL AND l.row_id IS NOT NULL) THEN root_cause END AS confirmed_cause
FROM once LEFT JOIN tags USING (source, tag_key)
