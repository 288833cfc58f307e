-- Channel-side listed quantity by channel, marketplace and fulfilment.
SELECT which_channel, market_place, fulfilment, count(*) AS listings, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS listed_quantity,
       count(*) FILTER (WHERE quantity = 0) AS zero_quantity
FROM listings WHERE wrong_sku = 0 AND is_parent = 0 GROUP BY ALL
