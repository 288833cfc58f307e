WITH r AS (
    SELECT 'amazon' AS platform, coalesce(currency, 'UNSPECIFIED') AS ccy, regexp_replace(reason, '^CR-', '') AS reason, request_date AS day,
           refunded_amount AS refund, qty::DOUBLE AS qty
    FROM amazon_returns
    UNION ALL
    SELECT 'ebay', coalesce(seller_currency, 'UNSPECIFIED'), reason, request_date::DATE, seller_refund_amount, return_qty FROM ebay_returns WHERE res_his_order = 0
),
g AS (
    SELECT d.report_date::DATE AS report_date, platform, ccy, reason, count(*) AS return_count,
           round(coalesce(sum(refund::DECIMAL(38, 10)), 0), 2)::DECIMAL(18, 2) AS total_refunded, sum(coalesce(qty, 0))::BIGINT AS units, max(day) AS last_return
    FROM range(DATE '2026-04-01', DATE '2026-07-02', INTERVAL 1 DAY) d(report_date)
    JOIN r ON day <= d.report_date AND day >= d.report_date - INTERVAL 3 MONTH
    GROUP BY ALL
)
SELECT report_date, platform, ccy, reason, return_count,
       ((2000 * return_count + sum(return_count) OVER w) // (2 * sum(return_count) OVER w) / 10.0)::DECIMAL(5, 1) AS pct_of_count,
       total_refunded, units, last_return
FROM g WINDOW w AS (PARTITION BY report_date, platform, ccy)
