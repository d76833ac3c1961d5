-- Validly purchased products with no purchase in the recent window.
SELECT DISTINCT product_id FROM purchase_unit_costs
WHERE product_id NOT IN (
    SELECT product_id FROM purchase_unit_costs
    WHERE purchase_date >= (SELECT MAX(purchase_date) FROM purchase_unit_costs) - 30
)
