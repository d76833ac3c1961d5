-- Latest valid purchase of each stale product.
SELECT product_id, supplier_name AS best_supplier, unit_cost AS best_cost, purchase_date
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id
                                 ORDER BY purchase_date DESC, unit_cost ASC NULLS LAST,
                                          supplier_name ASC NULLS LAST) AS rn
    FROM purchase_unit_costs
    WHERE product_id IN (SELECT product_id FROM stale_products)
) WHERE rn = 1
