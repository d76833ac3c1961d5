-- Sales rows dated within 45 days of the latest sale date of the whole table.
SELECT product_id, sale_date, quantity, total_amount
FROM sales_extract
WHERE sale_date >= (SELECT MAX(sale_date) FROM sales_extract) - 45
  AND sale_date <= (SELECT MAX(sale_date) FROM sales_extract)
