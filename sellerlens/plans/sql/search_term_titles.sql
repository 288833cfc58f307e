WITH terms AS (
    SELECT lower(trim(term, ' ')) AS term, sum(clicks)::BIGINT AS clicks, sum(spend) AS spend, sum(orders)::BIGINT AS orders
    FROM search_term_daily WHERE type IN ('keyword', 'auto') AND trim(term, ' ') <> '' GROUP BY 1
)
SELECT t.*, count(l.id) AS listings, count(DISTINCT l.ref_id) AS products
FROM terms t LEFT JOIN listings l ON contains(lower(l.title), t.term)
GROUP BY ALL
