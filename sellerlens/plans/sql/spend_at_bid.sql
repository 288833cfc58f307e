WITH known AS (
    SELECT source, sub_source_id, marketplace_id, parent_id, child_id, day, bid
    FROM (
        SELECT source, sub_source_id, marketplace_id, parent_id, child_id, snapshot_date AS day, 0 AS rank, NULL::TIMESTAMP AS moment, ppc_etl_id AS id, bid::DECIMAL(10,2) AS bid
        FROM ad_entities WHERE record_main_type = 'ad_group'
        UNION ALL
        SELECT source, sub_source_id, marketplace_id, parent_id, child_id, action_datetime::DATE, 1, action_datetime, id, try_cast(new_value AS DECIMAL(10,2))
        FROM marketing_records
        WHERE kind = 'ad_actions' AND action_type IN ('bid_change_logs') AND status = 'success' AND record_id = child_id
    )
    WHERE bid IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, sub_source_id, marketplace_id, parent_id, child_id, day ORDER BY rank DESC, moment DESC NULLS LAST, id DESC) = 1
),
priced AS (
    SELECT f.*, (
        SELECT max_by(k.bid, k.day) FROM known k
        WHERE k.day <= f.date AND k.source IS NOT DISTINCT FROM f.source AND k.sub_source_id IS NOT DISTINCT FROM f.sub_source_id
        AND k.marketplace_id IS NOT DISTINCT FROM f.marketplace_id AND k.parent_id IS NOT DISTINCT FROM f.parent_id
        AND k.child_id IS NOT DISTINCT FROM f.child_id
    ) AS bid
    FROM ad_daily f
    WHERE f.record_type = 'ad' AND f.source IN (1, 2)
)
SELECT source, sub_source_id, marketplace_id, parent_id, child_id, bid, count(DISTINCT date) AS days,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(spend) AS spend, sum(sales) AS sales, sum(orders) AS orders
FROM priced
GROUP BY ALL
