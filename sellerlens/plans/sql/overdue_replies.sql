WITH messages AS (SELECT * FROM support_records WHERE kind = 'ebay_messages'),
questions AS (
    SELECT q.id, q.sub_source, q.item_id, q.sender_id AS buyer, q.receive_date AS received_at, q.receive_date + INTERVAL 24 HOUR AS due_at, q.reply_status,
           least(CASE WHEN q.reply_status = 1 THEN q.response_date END, (
               SELECT min(r.receive_date) FROM messages r
               WHERE r.folder_id = 1 AND r.item_id = q.item_id AND r.receiver_id = q.sender_id AND r.receive_date >= q.receive_date)) AS replied_at
    FROM messages q
    WHERE q.folder_id = 0 AND q.no_reply = 0 AND q.ext_message_id IS NOT NULL AND q.receive_date IS NOT NULL AND q.sender_id <> 'eBay'
)
SELECT id, sub_source, item_id, buyer, received_at, due_at, replied_at
FROM questions
WHERE due_at <= TIMESTAMP '2026-07-01 00:00:00' AND (replied_at > due_at OR (replied_at IS NULL AND reply_status IS DISTINCT FROM 1))
