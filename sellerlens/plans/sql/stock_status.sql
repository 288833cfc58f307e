-- Out, low or in stock per stock row against a threshold of 10.
SELECT sku, location, stock, CASE WHEN stock <= 0 THEN 'out' WHEN stock < 10 THEN 'low' ELSE 'in' END AS status FROM stock_levels
