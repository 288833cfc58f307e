-- Fill rate and distinct values of every column of amazon_returns.
SELECT 'id' AS column_name, count(*) AS rows, count(id) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(id)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT id) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'request_date' AS column_name, count(*) AS rows, count(request_date) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(request_date)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT request_date) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'order_id' AS column_name, count(*) AS rows, count(order_id) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(order_id)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT order_id) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'asin' AS column_name, count(*) AS rows, count(asin) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(asin)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT asin) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'item_id' AS column_name, count(*) AS rows, count(item_id) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(item_id)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT item_id) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'fulfilment' AS column_name, count(*) AS rows, count(fulfilment) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(fulfilment)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT fulfilment) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'reason' AS column_name, count(*) AS rows, count(reason) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(reason)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT reason) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'comments' AS column_name, count(*) AS rows, count(comments) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(comments)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT comments) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'qty' AS column_name, count(*) AS rows, count(qty) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(qty)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT qty) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'sku' AS column_name, count(*) AS rows, count(sku) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(sku)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT sku) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'refunded_amount' AS column_name, count(*) AS rows, count(refunded_amount) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(refunded_amount)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT refunded_amount) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'currency' AS column_name, count(*) AS rows, count(currency) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(currency)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT currency) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'label_cost' AS column_name, count(*) AS rows, count(label_cost) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(label_cost)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT label_cost) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'category' AS column_name, count(*) AS rows, count(category) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(category)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT category) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'status' AS column_name, count(*) AS rows, count(status) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(status)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT status) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'sub_source' AS column_name, count(*) AS rows, count(sub_source) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(sub_source)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT sub_source) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'market_place' AS column_name, count(*) AS rows, count(market_place) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(market_place)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT market_place) AS distinct_values FROM amazon_returns
UNION ALL
SELECT 'sub_source_name' AS column_name, count(*) AS rows, count(sub_source_name) AS non_null, CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE ((2 * 100 * 10 * (count(sub_source_name)) + (count(*))) // (2 * (count(*)))) / 10.0 END AS DOUBLE) AS fill_pct, count(DISTINCT sub_source_name) AS distinct_values FROM amazon_returns
