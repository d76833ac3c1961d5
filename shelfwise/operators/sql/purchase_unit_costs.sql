-- Valid purchase rows with their unit cost.
SELECT purchase_date, product_id, supplier_name, quantity_purchased, total_amount,
       total_amount / quantity_purchased AS unit_cost
FROM purchases_extract
WHERE purchase_date IS NOT NULL AND quantity_purchased > 0
