-- Typed rows of the accepted sales feed lines.
SELECT file_name, line_no, sale_date, product_id, quantity, total_amount
FROM sales_feed_checked WHERE reason IS NULL
