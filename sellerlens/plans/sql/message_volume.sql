-- Message counts and backlog by type and store.
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY id) AS rn FROM buyer_messages) WHERE rn = 1)
SELECT message_type, sub_source, count(*) AS messages, count(*) FILTER (WHERE is_resolved = 0) AS unresolved,
       count(*) FILTER (WHERE no_reply = 1) AS no_reply
FROM m GROUP BY ALL
