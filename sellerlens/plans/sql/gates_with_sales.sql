WITH b AS (
    SELECT start_date, category_name,
           sum(click) FILTER (impression IS NOT NULL) / nullif(sum(impression) FILTER (click IS NOT NULL), 0) AS ctr,
           sum(conversion) FILTER (click IS NOT NULL) / nullif(sum(click) FILTER (conversion IS NOT NULL), 0) AS cvr
    FROM gates GROUP BY ALL
),
l AS (SELECT DISTINCT * FROM order_lines WHERE source = 1 AND order_status = 'Completed'),
s AS (
    SELECT g.id, sum(l.order_total) AS revenue, count(DISTINCT l.order_id) AS orders
    FROM gates g JOIN l ON l.asin = g.asin AND l.market_place = g.market_place AND l.order_sub_source = g.sub_source
        AND l.order_date::DATE BETWEEN g.start_date AND g.end_date
    GROUP BY g.id
)
SELECT g.id, g.asin, g.market_place, g.sub_source, g.start_date,
       CASE WHEN listing_status <> 'active' OR inventory_units <= 0 THEN 'G0'
            WHEN total_query_impression_count < 1000 THEN 'G1'
            WHEN previous_session > 0 AND (current_session - previous_session) * 100 < -15 * previous_session THEN 'G2'
            WHEN impression > 0 AND click / impression < b.ctr - 1e-12 THEN 'G3'
            WHEN click > 0 AND conversion / click < b.cvr - 1e-12 THEN 'G4'
            WHEN unit_sold > 0 AND return_count * 100 > unit_sold * 5 THEN 'G4.5'
            WHEN current_bsr - previous_bsr > 20 THEN 'G5' END AS failed_gate,
       coalesce(s.revenue, 0) AS revenue, coalesce(s.orders, 0) AS orders, g.current_session AS sessions,
       CASE WHEN unit_sold <> 0 THEN 100.0 * return_count / unit_sold END AS return_rate
FROM gates g LEFT JOIN b ON b.start_date = g.start_date AND b.category_name IS NOT DISTINCT FROM g.category_name
LEFT JOIN s ON s.id = g.id
