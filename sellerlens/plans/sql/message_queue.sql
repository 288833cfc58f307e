-- Messages awaiting a reply, oldest first.
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY id) AS rn FROM buyer_messages WHERE is_resolved = 0 AND no_reply = 0) WHERE rn = 1)
SELECT message_id, id, sub_source, from_msg, subject, order_id, date, message_type,
       CAST(floor(epoch_us(TIMESTAMP '2026-07-01 00:00:00' - date) / 86400000000.0) AS INTEGER) AS age_days,
       CAST(row_number() OVER (ORDER BY date, id) AS INTEGER) AS position
FROM m
