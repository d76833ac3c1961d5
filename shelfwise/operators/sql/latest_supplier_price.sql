-- Latest recent price of every supplier of every product.
SELECT product_id, supplier_name, purchase_date, unit_cost
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, supplier_name
                                 ORDER BY purchase_date DESC, unit_cost ASC NULLS LAST) AS rn
    FROM purchase_unit_costs
    WHERE purchase_date >= (SELECT MAX(purchase_date) FROM purchase_unit_costs) - 30
) WHERE rn = 1
