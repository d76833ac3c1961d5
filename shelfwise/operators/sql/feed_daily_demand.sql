-- Daily quantity, amount and line count per product from the loaded sales files.
SELECT product_id, sale_date, SUM(quantity) AS quantity, SUM(total_amount) AS total_amount, COUNT(*) AS lines
FROM sales_csv_load
GROUP BY product_id, sale_date
