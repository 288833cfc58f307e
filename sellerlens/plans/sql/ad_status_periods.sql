WITH known AS (
    SELECT source, sub_source_id, marketplace_id, parent_id, child_id, day, CASE WHEN state IN ('running', 'enabled') THEN 'active' ELSE state END AS status
    FROM (
        SELECT source, sub_source_id, marketplace_id, parent_id, child_id, snapshot_date AS day, 0 AS rank, NULL::TIMESTAMP AS moment, ppc_etl_id AS id, record_status AS state
        FROM ad_entities WHERE record_main_type = 'ad_group'
        UNION ALL
        SELECT source, sub_source_id, marketplace_id, parent_id, child_id, action_datetime::DATE, 1, action_datetime, id, new_value
        FROM marketing_records
        WHERE kind = 'ad_actions' AND action_type IN ('ad_pause_logs', 'ad_active_logs') AND status = 'success' AND record_id = child_id
    )
    WHERE state IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, sub_source_id, marketplace_id, parent_id, child_id, day ORDER BY rank DESC, moment DESC NULLS LAST, id DESC) = 1
),
changes AS (
    SELECT * FROM known
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY source, sub_source_id, marketplace_id, parent_id, child_id ORDER BY day)
),
periods AS (
    SELECT *, (lead(day) OVER (PARTITION BY source, sub_source_id, marketplace_id, parent_id, child_id ORDER BY day) - INTERVAL 1 DAY)::DATE AS period_end
    FROM changes
)
SELECT k.source, k.sub_source_id, k.marketplace_id, k.parent_id, k.child_id, k.day AS period_start, k.period_end, k.status,
       coalesce(sum(f.impressions), 0)::BIGINT AS impressions, coalesce(sum(f.clicks), 0)::BIGINT AS clicks,
       coalesce(sum(f.spend), 0) AS spend, coalesce(sum(f.sales), 0) AS sales
FROM periods k
LEFT JOIN ad_daily f ON f.record_type = 'ad' AND f.date >= k.day AND (k.period_end IS NULL OR f.date <= k.period_end)
        AND k.source IS NOT DISTINCT FROM f.source AND k.sub_source_id IS NOT DISTINCT FROM f.sub_source_id
        AND k.marketplace_id IS NOT DISTINCT FROM f.marketplace_id AND k.parent_id IS NOT DISTINCT FROM f.parent_id
        AND k.child_id IS NOT DISTINCT FROM f.child_id
GROUP BY ALL
