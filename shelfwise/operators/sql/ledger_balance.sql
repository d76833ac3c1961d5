-- Balance and counted movements per site, warehouse and product.
SELECT site_id, warehouse_id, product_id,
       CAST(COALESCE(SUM(CASE WHEN outflow = 1
                              THEN -ROUND(CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38, 10)), 2)
                              ELSE ROUND(CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38, 10)), 2) END), 0) AS DOUBLE) AS balance,
       COUNT(*) AS movements
FROM stock_ledger
WHERE voided = 0
GROUP BY site_id, warehouse_id, product_id
