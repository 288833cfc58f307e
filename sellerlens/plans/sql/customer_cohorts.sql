WITH buyers AS (
    SELECT order_id, customer_email FROM order_records WHERE kind = 'shipments' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY id) = 1
),
orders AS (
    SELECT lower(trim(customer_email, ' ')) AS customer, order_id, date_trunc('month', min(order_date))::DATE AS month
    FROM order_lines JOIN buyers USING (order_id)
    WHERE order_status = 'Completed' AND trim(customer_email, ' ') <> '' GROUP BY ALL
),
dated AS (SELECT *, min(month) OVER (PARTITION BY customer) AS cohort FROM orders),
sizes AS (SELECT cohort, count(DISTINCT customer) AS customers FROM dated GROUP BY cohort)
SELECT d.cohort, date_diff('month', d.cohort, d.month)::INTEGER AS months_after, count(DISTINCT d.customer) AS customers, count(*) AS orders,
       count(DISTINCT d.customer) / any_value(s.customers) AS share
FROM dated d JOIN sizes s ON s.cohort = d.cohort
GROUP BY d.cohort, d.month
