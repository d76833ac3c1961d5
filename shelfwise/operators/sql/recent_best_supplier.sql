-- Cheapest current supplier per product; ties to the first name.
SELECT product_id, supplier_name AS best_supplier, unit_cost AS best_cost, purchase_date
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id
                                 ORDER BY unit_cost ASC NULLS LAST, supplier_name ASC NULLS LAST) AS rn
    FROM latest_supplier_price
) WHERE rn = 1
