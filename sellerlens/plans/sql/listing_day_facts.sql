-- Sales, organic traffic, ads and returns per listing and day.
WITH sold AS (
  SELECT CAST(order_date AS DATE) AS day, CAST(source AS INTEGER) AS channel, order_sub_source AS store, market_place,
         CASE source WHEN 1 THEN asin WHEN 2 THEN item_id ELSE product_id END AS ref_id, count(DISTINCT order_id) AS orders,
         sum(quantity) AS units, sum(CAST(order_total AS DECIMAL(38,10))) AS revenue
  FROM (SELECT DISTINCT * FROM order_lines WHERE order_status = 'Completed' AND source IN (1, 2, 3)) GROUP BY ALL
), seen AS (
  SELECT date AS day, which_channel AS channel, sub_source AS store, market_place, ref_id, arg_min(impression, id) AS impressions, arg_min(click, id) AS clicks
  FROM traffic_daily GROUP BY ALL
), ads AS (
  SELECT date AS day, source AS channel, sub_source_id AS store, marketplace AS market_place, ref_id, sum(spend) AS ad_spend, sum(sales) AS ad_sales
  FROM ad_daily WHERE record_type = 'ad' AND source IN (1, 2) AND ref_id <> '0' GROUP BY ALL
), back AS (
  SELECT request_date AS day, 1 AS channel, sub_source AS store, market_place, asin AS ref_id, count(*) AS returns FROM amazon_returns GROUP BY ALL
  UNION ALL
  SELECT CAST(request_date AS DATE), 2, sub_source, market_place_code, CAST(item_id AS VARCHAR), count(*) FROM ebay_returns WHERE res_his_order = 0 GROUP BY ALL
), stacked AS (
  SELECT * FROM sold UNION ALL BY NAME SELECT * FROM seen UNION ALL BY NAME SELECT * FROM ads UNION ALL BY NAME SELECT * FROM back
)
SELECT day, channel, CAST(store AS BIGINT) AS store, market_place, ref_id, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units, CAST(round(coalesce(sum(revenue), 0), 2) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(ad_spend), 0) AS DECIMAL(18,2)) AS ad_spend, CAST(coalesce(sum(ad_sales), 0) AS DECIMAL(18,2)) AS ad_sales,
       CAST(coalesce(sum(returns), 0) AS BIGINT) AS returns
FROM stacked WHERE ref_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
