-- The latest twelve messages of every thread.
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY id) AS rn FROM buyer_messages) WHERE rn = 1), r AS (
  SELECT *, row_number() OVER (PARTITION BY from_msg, order_id, asin, subject ORDER BY date DESC, id DESC) AS rk FROM m
)
SELECT from_msg, order_id, asin, subject, CAST(rk AS INTEGER) AS rank, message_id, id, date, message_content FROM r WHERE rk <= 12
