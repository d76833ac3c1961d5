-- Per-site balance of listed, non-retired products in warehouse W01 of site A and W21 of site B.
SELECT b.site_id,
       CASE WHEN length(b.product_id) < 10 THEN lpad(b.product_id, 10, '0') ELSE b.product_id END AS product_id,
       c.product_code, c.product_name, c.unit_conversion,
       CAST(b.balance AS DOUBLE) AS current_stock
FROM (
    SELECT site_id, product_id,
           COALESCE(SUM(CASE WHEN outflow = 1
                             THEN -ROUND(CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38, 10)), 2)
                             ELSE ROUND(CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38, 10)), 2) END), 0) AS balance
    FROM stock_ledger
    WHERE voided = 0
      AND ((site_id = 'A' AND warehouse_id = 'W01') OR (site_id = 'B' AND warehouse_id = 'W21'))
    GROUP BY site_id, product_id
) b
JOIN product_catalog c ON c.site_id = b.site_id AND c.product_id = b.product_id AND c.voided = 0
