-- Listing keys whose SKU bridge is unsafe.
WITH g AS (
  SELECT ref_id, which_channel, market_place, sub_source, count(*) AS rows,
         count(*) FILTER (WHERE wrong_sku = 0) AS valid_rows, count(*) FILTER (WHERE wrong_sku = 1) AS flagged_rows,
         count(DISTINCT CASE WHEN wrong_sku = 0 AND trim(sku) <> '' THEN trim(sku) END) AS distinct_skus,
         count(DISTINCT CASE WHEN wrong_sku = 0 AND trim(mapped_sku) <> '' THEN trim(mapped_sku) END) AS distinct_mapped,
         count(*) FILTER (WHERE starts_with(sku, 'amzn.gr.')) AS alias_rows
  FROM listings GROUP BY ref_id, which_channel, market_place, sub_source
)
SELECT * FROM g WHERE valid_rows > 1 OR distinct_mapped > 1 OR alias_rows > 0
