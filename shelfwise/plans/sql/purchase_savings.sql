-- Each purchase against the supplier that all purchases of earlier dates would have suggested.
WITH priced AS (SELECT row_number() OVER () AS row_id, * FROM purchase_unit_costs),
anchors AS (
    SELECT purchase_date, LAG(purchase_date) OVER (ORDER BY purchase_date) AS anchor
    FROM (SELECT DISTINCT purchase_date FROM priced)
),
earlier AS (
    SELECT p.row_id, e.supplier_name, e.unit_cost, e.purchase_date, e.purchase_date >= a.anchor - 30 AS recent,
           ROW_NUMBER() OVER (PARTITION BY p.row_id, e.supplier_name ORDER BY e.purchase_date DESC, e.unit_cost ASC NULLS LAST) AS back
    FROM priced p JOIN anchors a ON a.purchase_date = p.purchase_date
    JOIN priced e ON e.product_id = p.product_id AND e.purchase_date < p.purchase_date
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY row_id ORDER BY recent DESC,
        CASE WHEN recent THEN NULL ELSE purchase_date END DESC NULLS LAST,
        unit_cost ASC NULLS LAST, supplier_name ASC NULLS LAST) AS place
    FROM earlier WHERE back = 1
)
SELECT p.purchase_date, p.product_id, p.supplier_name, p.quantity_purchased, p.unit_cost,
       r.supplier_name AS best_supplier, r.unit_cost AS best_cost,
       CASE WHEN p.unit_cost IS NOT NULL AND r.unit_cost IS NOT NULL
            THEN GREATEST(ROUND((p.unit_cost - r.unit_cost) * p.quantity_purchased, 6), 0) END AS saving
FROM priced p LEFT JOIN ranked r ON r.row_id = p.row_id AND r.place = 1
