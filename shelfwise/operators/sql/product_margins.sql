-- Monthly sales less what the units cost at the latest purchase up to each sale.
WITH costs AS (
    SELECT product_id, purchase_date, MIN(unit_cost) AS unit_cost FROM purchase_unit_costs
    WHERE unit_cost IS NOT NULL GROUP BY product_id, purchase_date
),
costed AS (
    SELECT s.*, s.quantity * c.unit_cost AS cost
    FROM sales_extract s ASOF LEFT JOIN costs c ON s.product_id = c.product_id AND s.sale_date >= c.purchase_date
)
SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       ROUND(SUM(quantity), 6) AS quantity, ROUND(SUM(total_amount), 6) AS revenue,
       COUNT(*) - COUNT(cost) AS uncosted_days, ROUND(SUM(cost), 6) AS cost,
       ROUND(SUM(total_amount) FILTER (cost IS NOT NULL) - SUM(cost), 6) AS margin
FROM costed GROUP BY 1, 2
