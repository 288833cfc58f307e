-- Catalogue size per channel and marketplace.
SELECT which_channel, market_place, count(*) AS listing_rows,
       count(DISTINCT CASE WHEN is_child = 1 THEN ref_id || chr(1) || CAST(sub_source AS VARCHAR) END) AS child_listings,
       count(*) FILTER (WHERE wrong_sku = 0) AS valid_rows, count(DISTINCT sub_source) AS stores
FROM listings GROUP BY which_channel, market_place
