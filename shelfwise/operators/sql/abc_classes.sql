-- Products by their share of a year's revenue; equal revenues share a class.
WITH revenues AS (
    SELECT product_id, CAST(ROUND(CAST(CAST(SUM(total_amount) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(28, 2)) AS revenue
    FROM sales_extract WHERE sale_date >= (SELECT MAX(sale_date) - 365 FROM sales_extract)
    GROUP BY product_id
),
shares AS (
    SELECT product_id, revenue,
           (SELECT SUM(revenue) FROM revenues WHERE revenue > 0) AS total,
           COALESCE((SELECT SUM(h.revenue) FROM revenues h WHERE h.revenue > 0 AND h.revenue > r.revenue), 0) AS higher
    FROM revenues r
)
SELECT product_id, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN revenue > 0 THEN CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0 END AS share,
       COALESCE(CAST(higher AS DOUBLE) / CAST(total AS DOUBLE), 0) AS share_before,
       CASE WHEN revenue <= 0 THEN 'C'
            WHEN CAST(higher AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(higher AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS class
FROM shares
