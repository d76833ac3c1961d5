-- Days of mean demand each stock row covers, and the day it runs out.
SELECT s.product_id, s.product_code, s.product_name, s.current_stock, f.forecast,
       CASE WHEN f.forecast > 0 THEN s.current_stock / f.forecast END AS cover_days,
       CAST((SELECT MAX(sale_date) + 1 FROM sales_extract)
            + CAST(FLOOR(CASE WHEN f.forecast > 0 THEN s.current_stock / f.forecast END) AS INTEGER) AS DATE) AS stockout_date
FROM stock_extract s
LEFT JOIN demand_forecast f ON f.product_id = s.product_id
