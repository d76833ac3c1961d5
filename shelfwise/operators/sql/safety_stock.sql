-- Mean quantity per row after the cutoff two months before the planning date, times the safety days.
SELECT product_id, AVG(quantity) * @safety_days@ AS min_stock
FROM sales_extract
WHERE sale_date > CAST((SELECT MAX(sale_date) + 1 FROM sales_extract) - INTERVAL 2 MONTH AS DATE)
GROUP BY product_id
