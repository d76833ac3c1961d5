-- Stock valued at the lots bought last.
WITH on_hand AS (
    SELECT product_id, SUM(CAST(current_stock AS DECIMAL(18, 2))) AS stock FROM stock_extract
    GROUP BY product_id HAVING SUM(CAST(current_stock AS DECIMAL(18, 2))) > 0
),
lots AS (
    SELECT product_id, purchase_date, SUM(total_amount) AS amount,
           SUM(ROUND(CAST(CAST(quantity_purchased AS VARCHAR) AS DECIMAL(28, 10)), 2)) AS units
    FROM purchase_unit_costs WHERE total_amount IS NOT NULL GROUP BY product_id, purchase_date
),
taken AS (
    SELECT l.*, LEAST(l.units, o.stock - COALESCE((SELECT SUM(n.units) FROM lots n
        WHERE n.product_id = l.product_id AND n.purchase_date > l.purchase_date), 0)) AS used
    FROM lots l JOIN on_hand o ON o.product_id = l.product_id WHERE l.units > 0
)
SELECT o.product_id, CAST(o.stock AS DOUBLE) AS stock, CAST(COALESCE(SUM(t.used), 0) AS DOUBLE) AS covered,
       SUM(t.amount * CAST(t.used AS DOUBLE) / CAST(t.units AS DOUBLE)) AS stock_value,
       MIN(t.purchase_date) AS oldest_purchase
FROM on_hand o LEFT JOIN taken t ON t.product_id = o.product_id AND t.used > 0
GROUP BY o.product_id, o.stock
