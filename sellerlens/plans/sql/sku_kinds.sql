-- Inventory SKUs as combo, pack or single, with locations and total stock.
SELECT sku, CASE WHEN contains(sku, '+') THEN 'combo' WHEN ends_with(trim(sku), 'PK') THEN 'pack' ELSE 'single' END AS kind,
       count(DISTINCT location) AS locations, CAST(sum(stock) AS BIGINT) AS total_stock
FROM stock_levels GROUP BY sku
