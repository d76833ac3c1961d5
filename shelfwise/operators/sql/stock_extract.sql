-- Stock per distinct (product, code, name, conversion), summed exactly over both sites.
SELECT product_id, product_code, product_name, unit_conversion,
       CAST(SUM(CAST(current_stock AS DECIMAL(38, 2))) AS DOUBLE) AS current_stock
FROM site_stock
GROUP BY product_id, product_code, product_name, unit_conversion
