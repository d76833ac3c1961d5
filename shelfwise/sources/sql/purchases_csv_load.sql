-- Typed rows of the accepted purchase feed lines.
SELECT file_name, line_no, purchase_date, product_id, supplier_name, quantity_purchased, total_amount
FROM purchase_feed_checked WHERE reason IS NULL
