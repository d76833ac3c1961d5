-- Stock to move from the site that has more than a week's demand to the one that has less.
WITH outflows AS (
    SELECT l.site_id, CASE WHEN length(l.product_id) < 10 THEN lpad(l.product_id, 10, '0') ELSE l.product_id END AS product_id,
           CAST(l.moved_at AS DATE) AS day, SUM(ROUND(CAST(CAST(l.quantity AS VARCHAR) AS DECIMAL(38, 10)), 2)) AS quantity
    FROM stock_ledger l JOIN product_catalog c ON c.site_id = l.site_id AND c.product_id = l.product_id AND c.voided = 0
    WHERE l.voided = 0 AND l.outflow = 1 AND l.quantity IS NOT NULL
      AND ((l.site_id = 'A' AND l.warehouse_id = 'W01') OR (l.site_id = 'B' AND l.warehouse_id = 'W21'))
    GROUP BY 1, 2, 3
),
balances AS (
    SELECT s.site_id, s.product_id, s.current_stock - 7 * COALESCE((
        SELECT GREATEST(AVG(CAST(o.quantity AS DOUBLE)), 0) FROM outflows o
        WHERE o.site_id = s.site_id AND o.product_id = s.product_id AND o.day >= (SELECT MAX(day) - 60 FROM outflows)), 0) AS balance
    FROM site_stock s
)
SELECT f.product_id, f.site_id AS from_site, t.site_id AS to_site, f.balance AS surplus, -t.balance AS shortage,
       CAST(FLOOR(LEAST(f.balance, -t.balance)) AS BIGINT) AS units
FROM balances f JOIN balances t ON t.product_id = f.product_id AND t.site_id <> f.site_id
WHERE f.balance > 0 AND t.balance < 0 AND LEAST(f.balance, -t.balance) >= 1
