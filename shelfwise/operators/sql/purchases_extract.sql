-- The distinct purchase lines with supplier names cut to 25 characters.
SELECT purchase_date, product_id, substring(supplier_name, 1, 25) AS supplier_name,
       quantity_purchased, total_amount
FROM purchases_extract_full_names
