-- Changed statuses and bids between consecutive snapshots of the ad entity tree.
WITH snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, sub_source_id, marketplace_id, parent_id, child_id, record_main_type, snapshot_date
                 ORDER BY ppc_etl_id DESC) AS rn FROM ad_entities) WHERE rn = 1
), d AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM (SELECT DISTINCT snapshot_date FROM ad_entities)
), j AS (
  SELECT c.source, c.sub_source_id, c.marketplace_id, c.parent_id, c.child_id, c.record_main_type, c.snapshot_date,
         p.record_status AS old_status, c.record_status AS new_status,
         CAST(CAST(p.bid AS DECIMAL(18,2)) AS VARCHAR) AS old_bid, CAST(CAST(c.bid AS DECIMAL(18,2)) AS VARCHAR) AS new_bid
  FROM snap c JOIN d ON d.snapshot_date = c.snapshot_date AND d.prev_date IS NOT NULL
  JOIN snap p ON p.snapshot_date = d.prev_date AND p.source = c.source AND p.sub_source_id = c.sub_source_id
   AND p.marketplace_id = c.marketplace_id AND p.parent_id = c.parent_id AND p.child_id = c.child_id AND p.record_main_type = c.record_main_type
), log AS (
  SELECT CAST(source AS INTEGER) AS source, CAST(sub_source_id AS INTEGER) AS sub_source_id, CAST(marketplace_id AS INTEGER) AS marketplace_id,
         parent_id, child_id, record_main_type AS record_type, 'status' AS field, old_status AS old_value, new_status AS new_value,
         CAST(snapshot_date - INTERVAL 1 DAY AS DATE) AS changed_at
  FROM j WHERE old_status IS DISTINCT FROM new_status
  UNION ALL
  SELECT source, sub_source_id, marketplace_id, parent_id, child_id, record_main_type, 'bid', old_bid, new_bid,
         CAST(snapshot_date - INTERVAL 1 DAY AS DATE)
  FROM j WHERE old_bid IS DISTINCT FROM new_bid
)
SELECT * FROM log
