-- Least-squares slope of the lowest unit cost per purchase date, over the latest 7 dates.
SELECT *, slope > 0 AS rising FROM (
  SELECT product_id, supplier_name, purchases, last_date, last_cost,
    CASE WHEN purchases > 1 THEN CASE WHEN abs(raw) < 0.000001 THEN 0 ELSE raw END END AS slope
  FROM (
    SELECT product_id, supplier_name, count(*) AS purchases, max(purchase_date) AS last_date,
      arg_max(cost, purchase_date) AS last_cost,
      (count(*) * sum(-back * cost) - sum(-back) * sum(cost))
        / nullif(count(*) * sum(back * back) - sum(back) * sum(back), 0) AS raw
    FROM (
      SELECT *, row_number() OVER (PARTITION BY product_id, supplier_name ORDER BY purchase_date DESC) AS back
      FROM (
        SELECT product_id, supplier_name, purchase_date, min(unit_cost) AS cost
        FROM purchase_unit_costs WHERE unit_cost IS NOT NULL GROUP BY ALL
      ) AS dates
    ) AS ranked
    WHERE back <= 7 GROUP BY product_id, supplier_name
  ) AS sums
) AS trend
