-- Every product of any exported report at every run stamp, with the figures of the stamp before.
WITH stamps AS (SELECT DISTINCT run_stamp FROM exported),
products AS (SELECT DISTINCT product_id FROM exported),
cells AS (
    SELECT p.product_id, s.run_stamp, COUNT(e.run_stamp) AS report_rows,
           CAST(COALESCE(SUM(e.suggested_purchase), 0) AS BIGINT) AS suggested_purchase,
           COALESCE(list_sort(list(DISTINCT e.packaging) FILTER (e.packaging IS NOT NULL)), []) AS packaging,
           MIN(e.best_supplier) AS best_supplier,
           CASE WHEN COUNT(e.run_stamp) = 0 THEN 0 ELSE SUM(e.est_total_cost) END AS est_total_cost
    FROM products p CROSS JOIN stamps s
    LEFT JOIN exported e ON e.product_id = p.product_id AND e.run_stamp = s.run_stamp
    GROUP BY p.product_id, s.run_stamp
)
SELECT *,
       LAG(suggested_purchase) OVER w AS previous_purchase,
       LAG(est_total_cost) OVER w AS previous_cost
FROM cells
WINDOW w AS (PARTITION BY product_id ORDER BY run_stamp)
